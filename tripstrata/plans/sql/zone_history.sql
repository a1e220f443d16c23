WITH versions AS (
    SELECT * FROM zone_states
    WINDOW w AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR borough IS DISTINCT FROM lag(borough) OVER w
         OR zone IS DISTINCT FROM lag(zone) OVER w
         OR service_zone IS DISTINCT FROM lag(service_zone) OVER w
)
SELECT locationid, CAST(row_number() OVER w AS INT) AS version_no, borough, zone, service_zone,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
