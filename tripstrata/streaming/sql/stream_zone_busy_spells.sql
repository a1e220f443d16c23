WITH marked AS (
    SELECT pulocationid, pickup,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTE AS after_pause
    FROM silver
    WHERE pickup IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM marked
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM numbered
GROUP BY pulocationid, spell
