-- uses: accepted_runs, conform_staged_status
SELECT run_id, snapshot_at, station_id, last_reported_at, bikes_available, ebikes_available,
       bikes_disabled, docks_available, docks_disabled, is_installed, is_renting, is_returning
FROM fact_station_status ANTI JOIN accepted_runs USING (run_id)
UNION ALL
SELECT * EXCLUDE (unreadable_values)
FROM conform_staged_status SEMI JOIN accepted_runs USING (run_id)
