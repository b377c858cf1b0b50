-- uses: classified_facts
WITH backwards AS (
    SELECT *, row_number() OVER newest_first AS place,
           count(DISTINCT health_status) OVER newest_first AS statuses
    FROM classified_facts
    WINDOW newest_first AS (PARTITION BY station_id ORDER BY micros DESC, run_id DESC)
), latest AS (
    SELECT *, min(snapshot_at) OVER (PARTITION BY station_id) AS status_since
    FROM backwards WHERE statuses = 1 QUALIFY place = 1
)
SELECT station_id, station_name, run_id, snapshot_at, bikes_available, docks_available,
       health_status, status_since,
       ((SELECT max(micros) FROM classified_facts) - micros) / 1e6 AS age_seconds
FROM dim_station LEFT JOIN latest USING (station_id)
