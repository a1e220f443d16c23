WITH issues AS (
    SELECT * EXCLUDE (delivery_id), 'old' AS issue FROM trips
    UNION ALL BY NAME
    SELECT *, 'new' AS issue FROM trips_revised
), counted AS (
    SELECT * EXCLUDE (issue),
           count(*) FILTER (issue = 'old') AS old_copies, count(*) FILTER (issue = 'new') AS new_copies
    FROM issues
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-02'
    GROUP BY ALL
)
SELECT *, CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM counted
WHERE old_copies <> new_copies
