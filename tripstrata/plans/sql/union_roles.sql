SELECT pickup_month, 'pickup' AS type, pu_zone AS zone_name FROM silver
UNION ALL
SELECT pickup_month, 'dropoff', do_zone FROM silver
