WITH both_issues AS (
    SELECT t.*, p.zone AS pu_zone, d.zone AS do_zone, payment_name, rate_code_name,
           CASE WHEN trip_distance < 1 THEN '<1 mile' WHEN trip_distance < 3 THEN '1-3 miles'
                WHEN trip_distance < 6 THEN '3-6 miles' WHEN trip_distance < 10 THEN '6-10 miles'
                ELSE '10+ miles' END AS distance_bucket
    FROM (SELECT *, false AS revised FROM trips UNION ALL BY NAME SELECT *, true AS revised FROM trips_revised) t
    JOIN zones p ON p.locationid = pulocationid
    JOIN zones d ON d.locationid = dolocationid
    LEFT JOIN payment_names USING (payment_type)
    LEFT JOIN rate_code_names USING (ratecodeid)
    WHERE passenger_count IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') = '2024-02'
), labelled AS (
    SELECT 'payment_type' AS mart, payment_name AS label, NULL AS type, ['count', 'total_amount'] AS measures, *
    FROM both_issues
    UNION ALL SELECT 'rate_code_type', rate_code_name, NULL, ['count', 'total_amount'], * FROM both_issues
    UNION ALL SELECT 'location_frequency', pu_zone, 'pickup', ['count'], * FROM both_issues
    UNION ALL SELECT 'location_frequency', do_zone, 'dropoff', ['count'], * FROM both_issues
    UNION ALL SELECT 'tip_by_payment', payment_name, NULL, ['trip_count', 'avg_tip', 'total_tip'], * FROM both_issues
    UNION ALL SELECT 'fare_by_distance', distance_bucket, NULL, ['trip_count', 'avg_fare', 'avg_total'], *
    FROM both_issues
), figures AS (
    SELECT mart, label, type, measure, revised,
           CASE measure WHEN 'total_amount' THEN sum(total_amount) WHEN 'total_tip' THEN sum(tip_amount)
                WHEN 'avg_fare' THEN avg(fare_amount) WHEN 'avg_total' THEN avg(total_amount)
                WHEN 'avg_tip' THEN avg(tip_amount) ELSE count(*) END AS value
    FROM (SELECT *, unnest(measures) AS measure FROM labelled)
    GROUP BY mart, label, type, measure, revised
)
SELECT mart, '2024-02' AS pickup_month, label, type, measure,
       max(value) FILTER (NOT revised) AS old_value, max(value) FILTER (revised) AS new_value
FROM figures
GROUP BY mart, label, type, measure
HAVING old_value IS DISTINCT FROM new_value AND (abs(old_value - new_value) < 1e-6 + 1e-12 * abs(old_value)) IS NOT TRUE
