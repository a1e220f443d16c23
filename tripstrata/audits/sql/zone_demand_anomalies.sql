WITH days AS (
    SELECT locationid, DATE '2024-01-01' + CAST(unnest(range(91)) AS INT) AS pickup_date FROM zones
), counts AS (
    SELECT d.locationid, d.pickup_date, count(s.pickup) AS trip_count
    FROM days d LEFT JOIN silver s ON s.pulocationid = d.locationid AND s.pickup_date = d.pickup_date
    GROUP BY ALL
), compared AS (
    SELECT *, avg(trip_count) OVER (
        PARTITION BY locationid, isodow(pickup_date) ORDER BY pickup_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS expected
    FROM counts
)
SELECT *, (trip_count - expected) / sqrt(expected + 1) AS score
FROM compared
WHERE pickup_date >= DATE '2024-01-29' AND abs(score) > 3
