WITH skipped AS (
    SELECT again.delivery_id, file_name, kept.delivery_id AS landed_delivery_id
    FROM deliveries again
    JOIN (FROM deliveries JOIN landed_deliveries USING (delivery_id)) kept USING (file_name)
    WHERE again.status = 'ok' AND again.delivery_id <> kept.delivery_id
), offered AS (
    SELECT delivery_id, t.* EXCLUDE (delivery_id) FROM skipped JOIN trips t USING (delivery_id)
), held AS (
    SELECT s.delivery_id, t.* EXCLUDE (delivery_id) FROM skipped s JOIN trips t ON t.delivery_id = landed_delivery_id
), added AS (FROM offered EXCEPT ALL FROM held), withdrawn AS (FROM held EXCEPT ALL FROM offered)
SELECT *,
       (SELECT count(*) FROM offered WHERE delivery_id = s.delivery_id) AS rows_offered,
       (SELECT count(*) FROM added WHERE delivery_id = s.delivery_id) AS rows_added,
       (SELECT count(*) FROM withdrawn WHERE delivery_id = s.delivery_id) AS rows_withdrawn
FROM skipped s
