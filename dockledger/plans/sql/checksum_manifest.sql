-- uses: landed_sources
SELECT run_id, source_order, source_name, captured_at, source_mode,
       source_name || '.json' AS file_name, url, strlen(body) AS size_bytes, sha256(body) AS sha256
FROM landed_sources ANTI JOIN raw_manifests USING (run_id)
WHERE complete
QUALIFY rank() OVER (PARTITION BY run_id ORDER BY captured_at, capture_id) = 1
