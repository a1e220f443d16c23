WITH arrivals AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(fetched_at AS DATE) AS fetch_date,
           CAST(fetch_date - last_day(tpep_pickup_datetime) AS INT) AS days_after_month, count(*) AS row_count
    FROM trips JOIN landed_deliveries USING (delivery_id) JOIN deliveries USING (delivery_id)
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY pickup_month ORDER BY fetch_date)
          / sum(row_count) OVER (PARTITION BY pickup_month) AS complete_share
FROM arrivals
