WITH visits AS (
    SELECT pulocationid AS airfield, 'pickup' AS type, do_borough AS other_borough, * FROM silver
    WHERE pu_service_zone = 'Airfield'
    UNION ALL
    SELECT dolocationid, 'dropoff', pu_borough, * FROM silver WHERE do_service_zone = 'Airfield'
)
SELECT pickup_month, CAST(airfield AS BIGINT) AS locationid, type, other_borough, count(*) AS trip_count,
       count(*) FILTER (isfinite(airport_fee) AND airport_fee > 0) AS fee_count,
       coalesce(sum(airport_fee) FILTER (isfinite(airport_fee) AND airport_fee > 0), 0) AS fee_amount,
       avg(fare_amount) AS avg_fare
FROM visits
GROUP BY ALL
