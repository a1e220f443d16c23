WITH RECURSIVE links AS (
    SELECT pulocationid AS from_id, dolocationid AS to_id,
           CAST(floor(list(duration ORDER BY duration)[CAST(ceil(count(*) / 2) AS INT)]) AS BIGINT) AS direct_seconds
    FROM silver
    WHERE pulocationid <> dolocationid AND floor(duration) BETWEEN 1 AND 21600
    GROUP BY 1, 2
), best (from_id, to_id, cost) USING KEY (from_id, to_id) AS (
    SELECT from_id, to_id, [direct_seconds, 1] FROM links
    UNION ALL
    SELECT b.from_id, l.to_id, min([b.cost[1] + l.direct_seconds, b.cost[2] + 1]) AS found
    FROM best b
    JOIN links l ON l.from_id = b.to_id
    LEFT JOIN recurring.best known ON known.from_id = b.from_id AND known.to_id = l.to_id
    GROUP BY 1, 2
    HAVING min(known.cost) IS NULL OR found < min(known.cost)
)
SELECT from_id, to_id, cost[1] AS seconds, CAST(cost[2] AS INT) AS hops, direct_seconds
FROM best LEFT JOIN links USING (from_id, to_id)
WHERE from_id <> to_id
