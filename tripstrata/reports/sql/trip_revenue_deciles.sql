WITH ranked AS (
    SELECT pickup_month, total_amount AS amount,
           ceil(10 * row_number() OVER (PARTITION BY pickup_month ORDER BY total_amount)
                / count(*) OVER (PARTITION BY pickup_month)) AS tenth
    FROM silver
    WHERE isfinite(total_amount) AND total_amount > 0
)
SELECT pickup_month, CAST(tenth AS INT) AS decile, count(*) AS trip_count, min(amount) AS min_total,
       max(amount) AS max_total, sum(amount) AS total_amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY pickup_month) AS revenue_share
FROM ranked
GROUP BY 1, 2
