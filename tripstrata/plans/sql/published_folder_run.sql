WITH published AS (
    SELECT 1 AS first_run, tpep_pickup_datetime, passenger_count, ratecodeid, pulocationid, dolocationid, total_amount
    FROM trips
    UNION ALL
    SELECT 2, tpep_pickup_datetime,
           if(passenger_count = trunc(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL),
           if(ratecodeid = trunc(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL),
           TRY_CAST(pulocationid AS INT), TRY_CAST(dolocationid AS INT), total_amount
    FROM trips_legacy
)
SELECT run_no, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, rate_code_name, count(*) AS "count",
       sum(total_amount) AS total_amount
FROM published
JOIN (VALUES (1), (2), (3)) runs (run_no) ON run_no >= first_run
LEFT JOIN rate_code_names USING (ratecodeid)
WHERE passenger_count IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones)
GROUP BY ALL
