-- uses: known_facts
SELECT station_id, station_name, run_id, snapshot_at, bikes_available, docks_available,
       disabled_assets, health_status, count(*) OVER (PARTITION BY station_id) AS facts_seen
FROM known_facts
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY micros DESC, run_id DESC) = 1
