-- uses: landed_sources
SELECT run_id, source_name, landed_by, strlen(body) AS size_bytes, sha256(body) AS sha256,
       coalesce(refused, 0) AS conflicts
FROM (
    SELECT run_id, source_name, body, capture_id AS landed_by
    FROM landed_sources WHERE outcome = 'new'
    UNION ALL BY NAME
    SELECT * FROM raw_files
)
LEFT JOIN (SELECT run_id, source_name, count(*) AS refused
           FROM landed_sources WHERE outcome = 'conflict' GROUP BY ALL) USING (run_id, source_name)
