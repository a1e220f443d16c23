WITH rides AS (
    SELECT DISTINCT vendorid, pickup, dropoff, pulocationid, dolocationid, pickup_date
    FROM silver WHERE pickup IS NOT NULL
), partnered AS (
    SELECT a.*, count(*) - 1 AS partners
    FROM rides a JOIN rides b USING (pulocationid, dolocationid)
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 300000000
    GROUP BY ALL
)
SELECT pulocationid, pickup_date, count(*) AS ride_count, count(*) FILTER (partners > 0) AS shareable_count,
       CAST(sum(partners) AS BIGINT) AS partner_links, max(partners) AS max_partners
FROM partnered
GROUP BY ALL
