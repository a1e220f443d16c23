WITH RECURSIVE records AS (
    SELECT vendorid, pulocationid, dolocationid, total_amount, tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff, count(*) AS copies
    FROM trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff, vendorid, pulocationid, dolocationid, total_amount) AS id
    FROM records
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM numbered a JOIN numbered b USING (vendorid, pulocationid, dolocationid, total_amount)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 10000000
      AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 10000000
), reached AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), members AS (
    SELECT one AS id, min(other) AS first_id FROM reached GROUP BY 1
)
SELECT vendorid, pulocationid, dolocationid, total_amount, min(pickup) AS first_pickup,
       arg_min(dropoff, id) AS first_dropoff, max(pickup) AS last_pickup, count(*) AS record_count,
       CAST(sum(copies) AS BIGINT) AS row_count
FROM numbered JOIN members USING (id)
GROUP BY 1, 2, 3, 4, first_id
