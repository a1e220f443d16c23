WITH ranked AS (
    SELECT date_trunc('month', pickup) AS month, pulocationid, count(*) AS trips,
           CAST(rank() OVER (PARTITION BY month ORDER BY count(*) DESC) AS INT) AS place
    FROM silver
    WHERE pickup IS NOT NULL
    GROUP BY 1, 2
)
SELECT strftime(n.month, '%Y-%m') AS pickup_month, n.pulocationid, n.trips AS trip_count, n.place AS zone_rank,
       coalesce(b.trips, 0) AS previous_count, b.place AS previous_rank, (n.trips - b.trips) / b.trips AS growth
FROM ranked n LEFT JOIN ranked b ON b.pulocationid = n.pulocationid AND b.month = n.month - INTERVAL 1 MONTH
