WITH aged AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           epoch_us(fetched_at) - epoch_us(tpep_pickup_datetime) AS age
    FROM trips LEFT JOIN deliveries USING (delivery_id)
)
SELECT pickup_date,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age > 7 * 86400e6 THEN 'late'
            ELSE 'on_time' END AS lane,
       count(*) AS row_count, CAST(floor(max(age) * 0.000001) AS BIGINT) AS max_age_seconds
FROM aged
GROUP BY ALL
