WITH cents AS (
    SELECT pickup_month, pu_borough,
           CAST(round(TRY_CAST(tip_amount AS DECIMAL(18, 8)) * 100) AS BIGINT) AS tip,
           CAST(round(TRY_CAST(fare_amount AS DECIMAL(18, 8)) * 100) AS BIGINT) AS fare
    FROM silver
    WHERE payment_type = 1 AND fare_amount BETWEEN 0.01 AND 1000000 AND tip_amount BETWEEN 0 AND 1000000
), binned AS (
    SELECT pickup_month, pu_borough, CAST(least(100 * tip // fare // 5 * 5, 50) AS INT) AS percent_from,
           cume_dist() OVER (PARTITION BY pickup_month, pu_borough ORDER BY percent_from) AS share
    FROM cents
)
SELECT pickup_month, pu_borough, percent_from, count(*) AS trip_count, max(share) AS cumulative_share
FROM binned
GROUP BY ALL
