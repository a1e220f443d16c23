WITH months AS (
    SELECT TRY_CAST(file_month || '-01' AS DATE) AS month,
           2 * count(DISTINCT file_name) FILTER (file_name IN (SELECT file_name FROM deliveries WHERE status = 'ok'))
               > count(DISTINCT file_name) AS mostly_landed
    FROM deliveries WHERE regexp_full_match(file_month, '[0-9]{4}-[0-9]{2}')
    GROUP BY month
), days AS (
    SELECT mostly_landed, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM months
), landed AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, delivery_id
    FROM trips JOIN landed_deliveries USING (delivery_id)
), counted AS (
    SELECT mostly_landed, pickup_date, count(delivery_id) AS row_count
    FROM days LEFT JOIN landed USING (pickup_date)
    GROUP BY ALL
)
SELECT pickup_date, row_count,
       quantile_cont(if(mostly_landed, row_count, NULL), 0.75) OVER (PARTITION BY isodow(pickup_date)) AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
            WHEN row_count < usual_rows / 4 THEN 'thin' ELSE 'ok' END AS coverage
FROM counted
