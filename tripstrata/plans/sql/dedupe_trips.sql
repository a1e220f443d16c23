SELECT * EXCLUDE (delivery_id), min(delivery_id) AS first_delivery_id, count(*) AS copies,
       count(DISTINCT delivery_id) AS delivery_count
FROM trips
GROUP BY ALL
