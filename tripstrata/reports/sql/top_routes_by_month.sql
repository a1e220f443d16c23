SELECT pickup_month, pu_borough,
       CAST(row_number() OVER (
           PARTITION BY pickup_month, pu_borough ORDER BY count(*) DESC, pulocationid, dolocationid
       ) AS INT) AS route_rank,
       pulocationid, dolocationid, pu_zone, do_zone, count(*) AS trip_count,
       round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount
FROM silver
GROUP BY pickup_month, pu_borough, pulocationid, dolocationid, pu_zone, do_zone
QUALIFY route_rank <= 10
