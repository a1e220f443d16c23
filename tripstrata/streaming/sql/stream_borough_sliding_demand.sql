WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM silver
    WHERE pickup IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pu_borough, count(*) AS trip_count,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND total_amount > 0), 0) AS gross_amount
FROM windows
GROUP BY ALL
