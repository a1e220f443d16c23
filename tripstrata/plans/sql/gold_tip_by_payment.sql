SELECT pickup_month, payment_name, count(*) AS trip_count, avg(tip_amount) AS avg_tip, sum(tip_amount) AS total_tip
FROM silver
GROUP BY ALL
