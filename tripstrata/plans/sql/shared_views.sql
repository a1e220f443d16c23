WITH
-- Trips with both zones' attributes, before the passenger rule.
zoned_trips AS (
    SELECT t.*,
           p.borough AS pu_borough, p.zone AS pu_zone, p.service_zone AS pu_service_zone,
           d.borough AS do_borough, d.zone AS do_zone, d.service_zone AS do_service_zone
    FROM trips t
    JOIN zones p ON p.locationid = t.pulocationid
    JOIN zones d ON d.locationid = t.dolocationid
),
-- Silver as it is stored.
stored_silver AS (
    SELECT * EXCLUDE (delivery_id) FROM zoned_trips WHERE passenger_count IS NOT NULL
),
payment_names (payment_type, payment_name) AS (
    VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')
),
rate_code_names (ratecodeid, rate_code_name) AS (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
           (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Null/unknown')
),
-- Silver with the keys and labels that the analyses use.
silver AS (
    SELECT *,
           tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff,
           strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration,
           CASE WHEN trip_distance < 1 THEN '<1 mile'
                WHEN trip_distance < 3 THEN '1-3 miles'
                WHEN trip_distance < 6 THEN '3-6 miles'
                WHEN trip_distance < 10 THEN '6-10 miles'
                ELSE '10+ miles' END AS distance_bucket
    FROM zoned_trips
    LEFT JOIN payment_names USING (payment_type)
    LEFT JOIN rate_code_names USING (ratecodeid)
    WHERE passenger_count IS NOT NULL
),
landed_deliveries AS (
    SELECT delivery_id FROM deliveries WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, delivery_id) = 1
),
-- The dimension after new ids are inserted, and after dated updates are applied.
enlarged_zones AS (
    SELECT *, CAST(NULL AS BIGINT) AS update_id FROM zones
    UNION ALL BY NAME
    SELECT * EXCLUDE (valid_from) FROM zone_updates ANTI JOIN zones USING (locationid)
    WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY update_id) = 1
),
zone_states AS (
    SELECT * FROM zones
    UNION ALL BY NAME
    SELECT * FROM zone_updates WHERE locationid IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid, valid_from ORDER BY update_id DESC) = 1
),
updated_zones AS (
    SELECT * FROM zone_states
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY valid_from DESC NULLS LAST) = 1
),
-- What spreadsheets and data frame libraries write for a missing value.
null_tokens (token) AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                   'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
-- Lookup lines, each judged on its own.
lookup_lines AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(line_text, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){0,3}')
                    THEN 'malformed'
                WHEN NOT regexp_matches(line_text, '^([0-9]{1,9}|"[0-9]{1,9}")(,|$)') THEN 'bad_id'
                ELSE 'valid' END AS verdict,
           CASE WHEN verdict = 'valid' THEN TRY_CAST(regexp_extract(line_text, '[0-9]+') AS INT) END AS locationid
    FROM zone_lines
)
