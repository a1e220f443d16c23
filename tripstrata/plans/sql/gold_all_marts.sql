SELECT 'location_frequency' AS mart, pickup_month, pu_zone AS label, 'pickup' AS type, count(*) AS trip_count
FROM silver GROUP BY 2, 3
UNION ALL BY NAME
SELECT 'location_frequency' AS mart, pickup_month, do_zone AS label, 'dropoff' AS type, count(*) AS trip_count
FROM silver GROUP BY 2, 3
UNION ALL BY NAME
SELECT 'payment_type' AS mart, pickup_month, payment_name AS label, count(*) AS trip_count,
       sum(total_amount) AS total_amount
FROM silver GROUP BY 2, 3
UNION ALL BY NAME
SELECT 'rate_code_type' AS mart, pickup_month, rate_code_name AS label, count(*) AS trip_count,
       sum(total_amount) AS total_amount
FROM silver GROUP BY 2, 3
UNION ALL BY NAME
SELECT 'fare_by_distance' AS mart, pickup_month, distance_bucket AS label, count(*) AS trip_count,
       avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total
FROM silver GROUP BY 2, 3
UNION ALL BY NAME
SELECT 'tip_by_payment' AS mart, pickup_month, payment_name AS label, count(*) AS trip_count,
       avg(tip_amount) AS avg_tip, sum(tip_amount) AS total_tip
FROM silver GROUP BY 2, 3
