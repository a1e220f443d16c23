SELECT pickup_month, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total, avg(tip_amount) AS avg_tip
FROM silver
GROUP BY ALL
