WITH columns AS (
    SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (delivery_id) FROM trips)
), cells AS (
    UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT column_name, cell, column_type = 'DOUBLE' AND cell IN ('nan', '-nan') AS is_nan,
           CASE column_type WHEN 'VARCHAR' THEN NULL
                            WHEN 'TIMESTAMP' THEN epoch_us(TRY_CAST(cell AS TIMESTAMP)) / 1e6
                            ELSE TRY_CAST(cell AS DOUBLE) END AS number
    FROM columns LEFT JOIN cells USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM trips) AS row_count,
       (SELECT count(*) FROM trips) - count(cell) AS null_count, count(*) FILTER (is_nan) AS nan_count,
       count(DISTINCT if(number = 0, '0', cell)) FILTER (NOT is_nan) AS distinct_count,
       min(number) FILTER (NOT is_nan) AS min_value, max(number) FILTER (NOT is_nan) AS max_value
FROM typed
GROUP BY column_name
