-- uses: accepted_runs, replaced_audit, replace_run_status
SELECT run_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM staged_runs) THEN 'untouched'
            WHEN run_id NOT IN (SELECT run_id FROM accepted_runs) THEN 'rejected'
            WHEN run_id IN (SELECT run_id FROM loaded_runs) THEN 'replaced'
            ELSE 'inserted' END AS load_action,
       source_mode, station_rows, status_rows, weather_rows, coalesce(facts, 0) AS stored_facts
FROM (SELECT run_id FROM staged_runs UNION SELECT run_id FROM loaded_runs)
LEFT JOIN replaced_audit USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS facts FROM replace_run_status GROUP BY ALL) USING (run_id)
