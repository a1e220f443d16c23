SELECT t.* EXCLUDE (delivery_id),
       p.borough AS pu_borough, p.zone AS pu_zone, p.service_zone AS pu_service_zone,
       d.borough AS do_borough, d.zone AS do_zone, d.service_zone AS do_service_zone
FROM trips t
JOIN enlarged_zones p ON p.locationid = t.pulocationid
JOIN enlarged_zones d ON d.locationid = t.dolocationid
WHERE passenger_count IS NOT NULL AND coalesce(p.update_id, d.update_id) IS NOT NULL
