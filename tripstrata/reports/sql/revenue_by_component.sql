WITH amounts AS (
    SELECT pickup_month, vendorid, component,
           CASE WHEN abs(amount) <= 1000000 THEN round(TRY_CAST(amount AS DECIMAL(18, 8)) * 100) END AS cents
    FROM silver UNPIVOT INCLUDE NULLS (amount FOR component IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
    ))
)
SELECT pickup_month, vendorid, component, count(*) FILTER (cents > 0) AS charged_count,
       count(*) FILTER (cents IS NULL) AS unusable_count,
       CAST(coalesce(sum(cents) FILTER (cents > 0), 0) AS BIGINT) AS charged_cents,
       CAST(coalesce(-sum(cents) FILTER (cents < 0), 0) AS BIGINT) AS refunded_cents,
       CAST(coalesce(sum(cents), 0) AS BIGINT) AS net_cents
FROM amounts
GROUP BY ALL
