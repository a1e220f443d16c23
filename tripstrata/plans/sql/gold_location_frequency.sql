SELECT pickup_month, pu_zone AS zone_name, 'pickup' AS type, count(*) AS "count" FROM silver GROUP BY 1, 2
UNION ALL
SELECT pickup_month, do_zone, 'dropoff', count(*) FROM silver GROUP BY 1, 2
