WITH flows AS (
    SELECT pickup_month, pu_borough, do_borough, count(*) AS trip_count,
           round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount
    FROM silver
    GROUP BY ALL
)
SELECT f.*, f.trip_count / sum(f.trip_count) OVER (PARTITION BY f.pickup_month, f.pu_borough) AS origin_share,
       coalesce(r.trip_count, 0) AS reverse_count
FROM flows f
LEFT JOIN flows r
       ON (f.pickup_month, f.pu_borough, f.do_borough) IS NOT DISTINCT FROM (r.pickup_month, r.do_borough, r.pu_borough)
