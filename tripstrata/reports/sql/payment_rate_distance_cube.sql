SELECT pickup_month, CAST(grouping(payment_type, ratecodeid, distance_bucket) AS INT) AS rolled_up,
       payment_type, ratecodeid, distance_bucket, count(*) AS trip_count,
       count(DISTINCT (pulocationid, dolocationid)) AS route_count,
       round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount
FROM silver
GROUP BY pickup_month, CUBE (payment_type, ratecodeid, distance_bucket)
