SELECT CASE grouping(pickup_month, pu_borough, pu_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       pickup_month, pu_borough, pu_zone, count(*) AS trip_count,
       round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount,
       round(round(sum(tip_amount) * 100, 4)) / 100 AS total_tip
FROM silver
GROUP BY ROLLUP (pickup_month, pu_borough, pu_zone)
