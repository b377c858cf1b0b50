-- uses: quality_report
SELECT run_id, check_name, loaded_at, source_mode, observed, expectation
FROM quality_report JOIN loaded_runs USING (run_id) WHERE NOT passed
