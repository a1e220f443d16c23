WITH ends AS (
    SELECT 'pickup' AS type, pulocationid AS location_id, * FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, * FROM trips
)
SELECT type, location_id, count(*) AS trip_count, count(passenger_count) AS lost_count,
       round(round(sum(total_amount) FILTER (passenger_count IS NOT NULL) * 100, 4)) / 100 AS lost_amount,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM ends ANTI JOIN zones ON locationid = location_id
GROUP BY ALL
