-- uses: landed_sources
SELECT capture_id, source_name, run_id, outcome, sha256(body) AS landed_sha256 FROM landed_sources
