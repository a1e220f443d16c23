SELECT t.* EXCLUDE (delivery_id), borough AS do_borough, zone AS do_zone, service_zone AS do_service_zone
FROM trips t JOIN zones ON locationid = dolocationid
