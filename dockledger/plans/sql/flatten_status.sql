-- uses: feed_values
SELECT run_id, feed_position, snapshot_at,
       max(as_text) FILTER (field = 'station_id') AS station_id,
       max(as_instant) FILTER (field = 'last_reported') AS last_reported_at,
       max(as_count) FILTER (field = 'num_bikes_available') AS bikes_available,
       max(as_count) FILTER (field = 'num_ebikes_available') AS ebikes_available,
       max(as_count) FILTER (field = 'num_bikes_disabled') AS bikes_disabled,
       max(as_count) FILTER (field = 'num_docks_available') AS docks_available,
       max(as_count) FILTER (field = 'num_docks_disabled') AS docks_disabled,
       max(as_flag) FILTER (field = 'is_installed') AS is_installed,
       max(as_flag) FILTER (field = 'is_renting') AS is_renting,
       max(as_flag) FILTER (field = 'is_returning') AS is_returning
FROM feed_values
LEFT JOIN (SELECT run_id, source_name, as_instant AS snapshot_at FROM feed_values
           WHERE feed_position = 0 AND field = 'last_updated') USING (run_id, source_name)
WHERE source_name = 'station_status' AND feed_position > 0
GROUP BY ALL
