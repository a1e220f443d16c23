WITH amounts AS (
    SELECT pickup_month, vendorid, total_amount,
           [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount, -improvement_surcharge,
            -congestion_surcharge, -airport_fee] AS terms
    FROM silver
), gaps AS (
    SELECT pickup_month, vendorid,
           CASE WHEN total_amount IS NOT NULL AND list_bool_and([abs(term) <= 1000000 FOR term IN terms])
                THEN list_sum([round(TRY_CAST(term AS DECIMAL(18, 8)) * 100) FOR term IN terms]) END AS gap
    FROM amounts
)
SELECT pickup_month, vendorid, count(*) AS trip_count, count(gap) AS checked_count,
       count(*) FILTER (gap > 0) AS over_count, count(*) FILTER (gap < 0) AS under_count,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS gap_cents
FROM gaps
GROUP BY ALL
