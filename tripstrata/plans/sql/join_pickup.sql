SELECT t.* EXCLUDE (delivery_id), borough AS pu_borough, zone AS pu_zone, service_zone AS pu_service_zone
FROM trips t JOIN zones ON locationid = pulocationid
