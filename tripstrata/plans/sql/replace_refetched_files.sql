WITH fetches_in_force AS (
    SELECT 1 AS run_no, delivery_id FROM landed_deliveries
    UNION ALL
    SELECT 2, delivery_id FROM deliveries WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT run_no, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_name, count(*) AS trip_count,
       avg(tip_amount) AS avg_tip, sum(tip_amount) AS total_tip
FROM trips JOIN fetches_in_force USING (delivery_id) LEFT JOIN payment_names USING (payment_type)
WHERE passenger_count IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones)
GROUP BY ALL
