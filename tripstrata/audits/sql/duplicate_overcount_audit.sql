WITH records AS (
    SELECT * EXCLUDE (delivery_id), count(*) AS copies, count(DISTINCT delivery_id) AS deliveries
    FROM silver
    GROUP BY ALL
)
SELECT pickup_month, vendorid, CAST(sum(copies) AS BIGINT) AS trip_count, count(*) AS distinct_count,
       CAST(sum(copies - deliveries) AS BIGINT) AS repeated_in_file,
       CAST(sum(deliveries - 1) AS BIGINT) AS repeated_across_files,
       round(round(sum(if(isfinite(total_amount), (copies - 1) * total_amount, 0)) * 100, 4)) / 100 AS surplus_amount
FROM records
GROUP BY ALL
