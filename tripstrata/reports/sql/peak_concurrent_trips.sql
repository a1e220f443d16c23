WITH rides AS (
    SELECT pickup_date, pickup, dropoff FROM silver WHERE duration > 0 AND duration <= 21600
), instants AS (
    SELECT i.pickup_date, i.pickup, i.starts, count(*) AS under_way
    FROM (SELECT pickup_date, pickup, count(*) AS starts FROM rides GROUP BY ALL) i
    JOIN rides r ON r.pickup <= i.pickup AND i.pickup < r.dropoff
    GROUP BY ALL
)
SELECT pickup_date, CAST(sum(starts) AS BIGINT) AS trip_count, max(under_way) AS peak_trips,
       first(pickup ORDER BY under_way DESC, pickup) AS peak_at
FROM instants
GROUP BY ALL
