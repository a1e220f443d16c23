WITH stored AS (
    SELECT * EXCLUDE (delivery_id), (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid) AS ride
    FROM trips
), revised AS (
    SELECT *, (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid) AS ride FROM trips_revised
)
SELECT * EXCLUDE (ride), 'kept' AS merge_action
FROM stored s ANTI JOIN revised r ON s.ride IS NOT DISTINCT FROM r.ride
UNION ALL BY NAME
SELECT * EXCLUDE (ride),
       if(EXISTS (FROM stored s WHERE s.ride IS NOT DISTINCT FROM r.ride), 'replaced', 'inserted') AS merge_action
FROM revised r
