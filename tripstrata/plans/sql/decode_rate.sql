SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, ratecodeid, rate_code_name
FROM silver
