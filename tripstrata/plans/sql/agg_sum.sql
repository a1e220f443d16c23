SELECT pickup_month, sum(total_amount) AS total_amount, sum(tip_amount) AS total_tip FROM silver GROUP BY ALL
