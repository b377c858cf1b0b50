WITH runs AS (
    SELECT run_id, count(*) AS facts, max(snapshot_at) AS newest,
           list((snapshot_at, station_id, last_reported_at, bikes_available, ebikes_available,
                 bikes_disabled, docks_available, docks_disabled,
                 is_installed, is_renting, is_returning) ORDER BY station_id) AS content
    FROM fact_station_status GROUP BY run_id
)
SELECT run_id, min(run_id) OVER alike AS canonical_run_id, count(*) OVER alike AS run_count,
       facts, newest AS snapshot_at
FROM runs WINDOW alike AS (PARTITION BY content)
QUALIFY run_count > 1
