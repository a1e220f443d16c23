WITH versions AS (
    SELECT locationid, zone, coalesce(valid_from, TIMESTAMP '-infinity') AS since FROM zone_states
), named AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, p.zone AS pu_zone, d.zone AS do_zone
    FROM (FROM trips WHERE passenger_count IS NOT NULL AND tpep_pickup_datetime IS NOT NULL) t
    ASOF JOIN versions p ON p.locationid = t.pulocationid AND t.tpep_pickup_datetime >= p.since
    ASOF JOIN versions d ON d.locationid = t.dolocationid AND t.tpep_pickup_datetime >= d.since
)
SELECT pickup_month, pu_zone AS zone_name, 'pickup' AS type, count(*) AS "count" FROM named GROUP BY 1, 2
UNION ALL
SELECT pickup_month, do_zone, 'dropoff', count(*) FROM named GROUP BY 1, 2
