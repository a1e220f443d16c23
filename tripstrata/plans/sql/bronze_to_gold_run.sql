SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_name, count(*) AS "count",
       sum(total_amount) AS total_amount
FROM trips JOIN landed_deliveries USING (delivery_id) LEFT JOIN payment_names USING (payment_type)
WHERE passenger_count IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM lookup_lines) AND dolocationid IN (SELECT locationid FROM lookup_lines)
GROUP BY ALL
