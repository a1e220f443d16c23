WITH days AS (
    SELECT pulocationid, pickup_date, count(*) AS trip_count,
           coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND total_amount > 0), 0) AS gross_amount
    FROM silver
    WHERE pickup IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
       CAST(sum(e.trip_count) FILTER (e.pickup_date >= d.pickup_date - 6) AS BIGINT) AS trips_7d,
       sum(e.gross_amount) FILTER (e.pickup_date >= d.pickup_date - 6) AS gross_7d,
       sum(e.gross_amount) FILTER (e.pickup_date >= date_trunc('month', d.pickup_date)) AS gross_month_to_date
FROM days d JOIN days e ON e.pulocationid = d.pulocationid AND e.pickup_date <= d.pickup_date
GROUP BY 1, 2, 3, 4
