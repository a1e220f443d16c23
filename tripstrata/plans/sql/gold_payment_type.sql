SELECT pickup_month, payment_name, count(*) AS "count", sum(total_amount) AS total_amount
FROM silver
GROUP BY ALL
