WITH hours AS (
    SELECT locationid, CAST(hour // 24 + 1 AS INT) AS day_of_week, CAST(hour % 24 AS INT) AS hour_of_day
    FROM (SELECT locationid, unnest(range(168)) AS hour FROM zones)
), counted AS (
    SELECT *,
           (SELECT count(*) FROM silver
            WHERE pulocationid = locationid AND isodow(pickup) = day_of_week AND hour(pickup) = hour_of_day) AS pickups,
           (SELECT count(*) FROM silver
            WHERE dolocationid = locationid AND isodow(dropoff) = day_of_week
              AND hour(dropoff) = hour_of_day) AS dropoffs
    FROM hours
)
SELECT *, dropoffs - pickups AS net_inflow,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY locationid ORDER BY day_of_week, hour_of_day) AS BIGINT)
           AS running_inflow
FROM counted
