SELECT line_id, edition, line_no,
       CASE WHEN verdict <> 'valid' THEN verdict
            WHEN line_id = min(line_id) OVER (PARTITION BY locationid) THEN 'loaded'
            ELSE 'repeated_id' END AS outcome,
       locationid
FROM lookup_lines
