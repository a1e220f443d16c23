SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, c.total_amount AS amount,
       min(c.delivery_id) AS charge_delivery_id, min(r.delivery_id) AS reversal_delivery_id
FROM trips c JOIN trips r USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE isfinite(c.total_amount) AND c.total_amount > 0 AND r.total_amount = -c.total_amount
GROUP BY ALL
