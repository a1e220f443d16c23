WITH checked AS (
    SELECT delivery_id,
           tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing_time,
           (tpep_dropoff_datetime <= tpep_pickup_datetime) IS TRUE AS non_positive_duration,
           (tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 6 HOUR) IS TRUE AS long_duration,
           (trip_distance > 0 AND trip_distance <= 100) IS NOT TRUE AS bad_distance,
           (passenger_count BETWEEN 1 AND 6) IS NOT TRUE AS bad_passenger_count,
           (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE AS bad_total,
           (store_and_fwd_flag IN ('Y', 'N')) IS NOT TRUE AS bad_flag
    FROM trips
)
SELECT delivery_id, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
       count(*) FILTER (broken) / count(*) AS violation_rate
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (delivery_id)) INTO NAME rule VALUE broken)
GROUP BY 1, 2
