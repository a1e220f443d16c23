SELECT strftime(pickup, '%Y') || '-Q' || quarter(pickup) AS pickup_quarter, distance_bucket,
       count(DISTINCT pickup_month) AS month_count, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(total_amount) AS avg_total
FROM silver
GROUP BY ALL
