SELECT *,
       CASE WHEN passenger_count IS NULL THEN 'null_passenger_count'
            WHEN pulocationid IS NULL THEN 'null_pickup_zone'
            WHEN pulocationid NOT IN (SELECT locationid FROM zones) THEN 'unknown_pickup_zone'
            WHEN dolocationid IS NULL THEN 'null_dropoff_zone'
            WHEN dolocationid NOT IN (SELECT locationid FROM zones) THEN 'unknown_dropoff_zone' END AS reason
FROM trips
WHERE reason IS NOT NULL
