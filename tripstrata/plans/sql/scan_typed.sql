SELECT * EXCLUDE (delivery_id) FROM trips
