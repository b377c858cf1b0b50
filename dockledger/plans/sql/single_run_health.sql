-- uses: known_facts
SELECT run_id, station_id, station_name, bikes_available, docks_available, disabled_assets,
       health_status, fill_ratio AS bike_fill_ratio,
       count(*) OVER (PARTITION BY health_status) AS status_stations
FROM known_facts
WHERE run_id = (SELECT first(run_id ORDER BY status_rows DESC, loaded_at DESC, run_id DESC)
                FROM loaded_runs)
