SELECT * EXCLUDE (delivery_id) FROM trips WHERE passenger_count IS NOT NULL
