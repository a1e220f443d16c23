WITH issues AS (
    SELECT * FROM trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2024-02'
    UNION ALL BY NAME
    SELECT * FROM trips_revised WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-02'
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_name, count(*) AS "count",
       sum(total_amount) AS total_amount
FROM issues LEFT JOIN payment_names USING (payment_type)
WHERE passenger_count IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones)
GROUP BY ALL
