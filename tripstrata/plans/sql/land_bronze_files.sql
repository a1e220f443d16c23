SELECT delivery_id, file_name,
       CASE WHEN delivery_id IN (FROM landed_deliveries) THEN 'landed'
            WHEN status = 'ok' THEN 'skipped'
            ELSE 'failed' END AS action,
       (SELECT count(*) FROM trips t WHERE t.delivery_id = d.delivery_id) AS rows_offered,
       (SELECT count(*) FROM trips t SEMI JOIN landed_deliveries USING (delivery_id)
        WHERE t.delivery_id = d.delivery_id) AS rows_landed
FROM deliveries d
