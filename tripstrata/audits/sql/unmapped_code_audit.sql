WITH codes AS (
    SELECT 'payment_type' AS code_column, payment_type AS code, * FROM silver WHERE payment_name IS NULL
    UNION ALL
    SELECT 'ratecodeid', ratecodeid, * FROM silver WHERE rate_code_name IS NULL
)
SELECT pickup_month, vendorid, code_column, code, count(*) AS trip_count,
       round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount
FROM codes
GROUP BY ALL
