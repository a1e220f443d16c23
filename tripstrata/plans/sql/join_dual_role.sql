SELECT * EXCLUDE (delivery_id) FROM zoned_trips
