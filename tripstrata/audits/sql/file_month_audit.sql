SELECT delivery_id, pickup_month, file_month,
       CASE WHEN pickup_month IS NULL OR file_month IS NULL THEN 'unknown'
            WHEN pickup_month < file_month THEN 'earlier'
            WHEN pickup_month = file_month THEN 'same'
            ELSE 'later' END AS placement,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS file_share
FROM (SELECT delivery_id, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM trips)
LEFT JOIN deliveries USING (delivery_id)
GROUP BY 1, 2, 3
