SELECT pickup_date,
       CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pulocationid) AS INT) AS zone_rank,
       pulocationid, pu_zone, count(*) AS trip_count
FROM silver
WHERE pickup IS NOT NULL
GROUP BY pickup_date, pulocationid, pu_zone
QUALIFY zone_rank <= 5
