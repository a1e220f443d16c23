WITH fares AS (
    SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid,
           CAST(round(TRY_CAST(fare_amount AS DECIMAL(18, 8)) * 100) AS BIGINT) AS fare_cents
    FROM silver
    WHERE fare_amount > 0 AND fare_amount <= 1000000
), quartiles AS (
    SELECT pulocationid, dolocationid,
           list(fare_cents ORDER BY fare_cents)[CAST(ceil(count(*) / 4) AS INT)] AS q1_cents,
           list(fare_cents ORDER BY fare_cents)[CAST(ceil(3 * count(*) / 4) AS INT)] AS q3_cents
    FROM fares
    GROUP BY 1, 2
    HAVING count(*) >= 8
)
SELECT *, if(fare_cents < q1_cents, 'low', 'high') AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
