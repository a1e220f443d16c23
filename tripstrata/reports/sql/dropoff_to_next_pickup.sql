WITH waits AS (
    SELECT a.dolocationid, a.dropoff, (epoch_us(b.pickup) - epoch_us(a.dropoff)) / 1e6 AS wait
    FROM (FROM silver WHERE dropoff IS NOT NULL) a
    ASOF LEFT JOIN (FROM silver WHERE pickup IS NOT NULL) b ON b.pulocationid = a.dolocationid AND a.dropoff < b.pickup
)
SELECT dolocationid, CAST(hour(dropoff) AS INT) AS hour_of_day, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS matched_count, avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
