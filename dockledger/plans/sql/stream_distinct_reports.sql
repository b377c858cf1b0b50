SELECT station_id, last_reported_at, run_id AS first_run_id, snapshot_at AS first_snapshot_at,
       max(snapshot_at) OVER report AS last_snapshot_at, count(*) OVER report AS sightings,
       bikes_available, docks_available
FROM fact_station_status WHERE last_reported_at IS NOT NULL
WINDOW report AS (PARTITION BY station_id, last_reported_at)
QUALIFY row_number() OVER (report ORDER BY snapshot_at, run_id) = 1
