-- uses: landed_sources
SELECT capture_id, source_name, run_id, captured_at, outcome AS reason
FROM landed_sources WHERE outcome IN ('conflict', 'missing', 'invalid_run_id')
