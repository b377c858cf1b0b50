-- uses: known_facts
WITH waiting AS (
    SELECT * FROM known_facts
    QUALIFY min(disabled_assets) OVER (
        PARTITION BY station_id ORDER BY micros DESC, run_id DESC) > 0
), backlog AS (
    SELECT station_id, region_id,
           last(w.disabled_assets ORDER BY micros, run_id) AS disabled_assets,
           max(w.disabled_assets) AS peak_assets, min(snapshot_at) AS waiting_since,
           (max(micros) - min(micros)) / 1e6 AS waiting_seconds
    FROM waiting AS w GROUP BY ALL
)
SELECT station_id, region_id,
       row_number() OVER (
           PARTITION BY region_id ORDER BY waiting_seconds DESC, disabled_assets DESC, station_id
       )::INTEGER AS region_position,
       disabled_assets, peak_assets, waiting_since, waiting_seconds
FROM backlog
