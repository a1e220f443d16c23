SELECT pickup_month, pulocationid, pu_zone, count(*) AS trip_count,
       avg(if(payment_type = 1, 1, 0)) AS credit_card, avg(if(payment_type = 2, 1, 0)) AS cash,
       avg(if(payment_type = 3, 1, 0)) AS no_charge, avg(if(payment_type = 4, 1, 0)) AS dispute,
       avg(if(payment_type = 5, 1, 0)) AS unknown_payment, avg(if(payment_type = 6, 1, 0)) AS voided_trip,
       avg(if(payment_name IS NULL, 1, 0)) AS unmapped
FROM silver
GROUP BY ALL
