-- uses: quality_report
SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, source_mode, check_name,
       count(*) AS run_count, count(*) FILTER (NOT passed) AS failed_runs,
       count(*) FILTER (passed) / count(*) AS pass_rate,
       if(min(check_order) IN (1, 6), min(observed), max(observed)) AS worst_observed,
       last(run_id ORDER BY loaded_at, run_id) FILTER (NOT passed) AS last_failed_run_id
FROM quality_report JOIN loaded_runs USING (run_id) GROUP BY ALL
