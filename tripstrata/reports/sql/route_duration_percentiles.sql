SELECT pulocationid, dolocationid, count(*) AS trip_count, quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.9) AS p90_seconds, quantile_cont(duration, 0.99) AS p99_seconds
FROM silver
WHERE duration > 0 AND duration <= 21600
GROUP BY ALL
