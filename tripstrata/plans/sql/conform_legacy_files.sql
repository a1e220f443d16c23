WITH legacy AS (
    SELECT 'legacy' AS source_layout,
           l.* EXCLUDE (dispatch_note) REPLACE (
               TRY_CAST(vendorid AS INT) AS vendorid,
               TRY_CAST(pulocationid AS INT) AS pulocationid,
               TRY_CAST(dolocationid AS INT) AS dolocationid,
               if(passenger_count = trunc(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL)
                   AS passenger_count,
               if(ratecodeid = trunc(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid
           ),
           list_count([l.vendorid, l.pulocationid, l.dolocationid, l.passenger_count, l.ratecodeid]) AS had
    FROM trips_legacy l
)
SELECT 'current' AS source_layout, * EXCLUDE (delivery_id), 0 AS lost_values FROM trips
UNION ALL BY NAME
SELECT * EXCLUDE (had),
       CAST(had - list_count([vendorid, pulocationid, dolocationid, passenger_count, ratecodeid]) AS INT) AS lost_values
FROM legacy
