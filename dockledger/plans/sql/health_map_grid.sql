-- uses: known_facts
WITH shares AS (
    SELECT snapshot_date, station_id, capacity,
           floor(latitude * 200)::INTEGER AS cell_row, floor(longitude * 200)::INTEGER AS cell_col,
           count(*) FILTER (health_status != 'healthy') / count(*) AS share
    FROM known_facts WHERE in_area GROUP BY ALL
)
SELECT snapshot_date, cell_row, cell_col, count(*) AS stations,
       sum(greatest(capacity, 0))::BIGINT AS capacity_total, avg(share) AS mean_share,
       first(station_id ORDER BY share DESC, station_id) AS worst_station_id,
       max(share) AS worst_share
FROM shares GROUP BY ALL
