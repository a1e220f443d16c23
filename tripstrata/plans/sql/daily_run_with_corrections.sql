WITH corrected AS (
    SELECT * FROM trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2024-02'
    UNION ALL BY NAME
    SELECT * FROM trips_revised WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-02'
), trips_in_force AS (
    SELECT 1 AS run_no, * FROM trips
    UNION ALL BY NAME
    SELECT unnest([2, 3, 4]) AS run_no, * FROM corrected
), zones_in_force AS (
    SELECT unnest(if(update_id IS NULL, [1, 2, 3, 4], [3, 4])) AS run_no, locationid, zone FROM enlarged_zones
), ends AS (
    SELECT t.run_no, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           unnest([p.zone, d.zone]) AS zone_name, unnest(['pickup', 'dropoff']) AS type
    FROM trips_in_force t
    JOIN zones_in_force p ON p.run_no = t.run_no AND p.locationid = t.pulocationid
    JOIN zones_in_force d ON d.run_no = t.run_no AND d.locationid = t.dolocationid
    WHERE passenger_count IS NOT NULL
)
SELECT *, count(*) AS "count" FROM ends GROUP BY ALL
