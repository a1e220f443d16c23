SELECT locationid, borough, zone, service_zone, valid_from, update_id FROM updated_zones
