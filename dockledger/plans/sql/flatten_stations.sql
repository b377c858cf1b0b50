-- uses: feed_values
SELECT run_id, feed_position, captured_at,
       max(as_text) FILTER (field = 'station_id') AS station_id,
       max(as_text) FILTER (field = 'name') AS station_name,
       max(as_number) FILTER (field = 'lat') AS latitude,
       max(as_number) FILTER (field = 'lon') AS longitude,
       max(as_count) FILTER (field = 'capacity') AS capacity,
       max(as_text) FILTER (field = 'region_id') AS region_id,
       max(as_text) FILTER (field = 'station_type') AS station_type
FROM feed_values JOIN raw_manifests USING (run_id)
WHERE source_name = 'station_information' AND feed_position > 0
GROUP BY ALL
