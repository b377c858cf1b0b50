-- The load audit after the accepted runs are loaded, without load times.
-- uses: accepted_runs
SELECT run_id, source_mode, station_rows, status_rows, weather_rows
FROM loaded_runs ANTI JOIN accepted_runs USING (run_id)
UNION ALL
SELECT run_id, source_mode,
       (SELECT count(*)::INTEGER FROM staged_stations WHERE run_id = a.run_id),
       (SELECT count(*)::INTEGER FROM staged_status WHERE run_id = a.run_id),
       (SELECT count(*)::INTEGER FROM staged_weather WHERE run_id = a.run_id)
FROM accepted_runs AS a
