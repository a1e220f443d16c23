SELECT pickup_month, payment_name,
       count(*) FILTER (fetched_at < TIMESTAMP '2024-03-05') AS published_count, count(*) AS silver_count,
       sum(total_amount) FILTER (fetched_at < TIMESTAMP '2024-03-05') AS published_amount,
       sum(total_amount) AS silver_amount,
       CASE published_count WHEN 0 THEN 'missing' WHEN silver_count THEN 'match' ELSE 'stale' END AS status
FROM silver LEFT JOIN deliveries USING (delivery_id)
GROUP BY 1, 2
