SELECT pickup_month, distance_bucket, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(total_amount) AS avg_total
FROM silver
GROUP BY ALL
