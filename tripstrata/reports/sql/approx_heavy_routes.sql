SELECT pickup_month, pulocationid, dolocationid,
       CAST(sum(count(*)) OVER (PARTITION BY pickup_month) AS BIGINT) AS month_trips, count(*) AS approx_count
FROM silver
GROUP BY 1, 2, 3
QUALIFY approx_count >= 0.002 * month_trips
