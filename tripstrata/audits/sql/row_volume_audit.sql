SELECT (SELECT count(*) FROM trips) AS rows_in,
       (SELECT count(passenger_count) FROM trips) AS rows_clean,
       (SELECT count(passenger_count) FROM trips JOIN zones ON locationid = pulocationid) AS rows_pickup_known,
       (SELECT count(*) FROM silver) AS rows_silver,
       (SELECT count(*) FROM silver WHERE pu_zone IS NULL) AS null_zone
