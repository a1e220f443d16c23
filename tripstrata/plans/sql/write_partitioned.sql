SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM stored_silver
