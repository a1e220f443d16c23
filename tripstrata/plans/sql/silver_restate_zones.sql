SELECT pickup_month, p.borough AS pu_borough, count(*) AS trip_count,
       count(*) FILTER (
           (p.borough, p.zone, p.service_zone, d.borough, d.zone, d.service_zone) IS DISTINCT FROM
           (s.pu_borough, s.pu_zone, s.pu_service_zone, s.do_borough, s.do_zone, s.do_service_zone)
       ) AS restated_count,
       round(round(sum(total_amount) * 100, 4)) / 100 AS total_amount
FROM silver s
JOIN updated_zones p ON p.locationid = s.pulocationid
JOIN updated_zones d ON d.locationid = s.dolocationid
GROUP BY 1, 2
