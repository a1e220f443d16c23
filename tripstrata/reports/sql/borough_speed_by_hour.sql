WITH speeds AS (
    SELECT pu_borough, CAST(isodow(pickup) AS INT) AS day_of_week, CAST(hour(pickup) AS INT) AS hour_of_day,
           count(*) AS trip_count, sum(trip_distance) / sum(duration / 3600) AS mph
    FROM silver
    WHERE trip_distance > 0 AND trip_distance <= 100 AND duration > 0 AND duration <= 21600
    GROUP BY ALL
)
SELECT *, max(mph) OVER (PARTITION BY pu_borough) / mph AS slowdown FROM speeds
