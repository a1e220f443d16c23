WITH amounts AS (
    SELECT pickup_month, vendorid, pickup, dropoff, pulocationid, dolocationid, abs(total_amount) AS amount,
           count(*) AS records,
           count(*) FILTER (isfinite(total_amount) AND total_amount > 0) AS charges,
           count(*) FILTER (isfinite(total_amount) AND total_amount < 0) AS reversals
    FROM silver
    GROUP BY ALL
), paired AS (
    SELECT *, if(vendorid IS NULL OR pickup IS NULL OR dropoff IS NULL, 0, least(charges, reversals)) AS pairs
    FROM amounts
)
SELECT pickup_month, vendorid, CAST(sum(records) AS BIGINT) AS trip_count,
       CAST(sum(pairs) AS BIGINT) AS cancelled_pairs,
       coalesce(sum(pairs * amount) FILTER (pairs > 0), 0) AS cancelled_amount,
       CAST(sum(reversals - pairs) AS BIGINT) AS open_reversals,
       trip_count - 2 * cancelled_pairs - open_reversals AS net_trips
FROM paired
GROUP BY 1, 2
