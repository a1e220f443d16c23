SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, tip_amount,
       total_amount, pickup_month, payment_name, rate_code_name, distance_bucket
FROM silver
