SELECT locationid, borough, zone, service_zone, update_id FROM enlarged_zones
