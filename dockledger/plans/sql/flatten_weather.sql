-- uses: feed_values
SELECT run_id,
       max(as_wall_clock) FILTER (field = 'current.time') AS observed_at,
       max(as_number) FILTER (field = 'latitude') AS latitude,
       max(as_number) FILTER (field = 'longitude') AS longitude,
       max(as_number) FILTER (field = 'current.temperature_2m') AS temperature_c,
       max(as_number) FILTER (field = 'current.precipitation') AS precipitation_mm,
       max(as_number) FILTER (field = 'current.wind_speed_10m') AS wind_speed_kmh
FROM feed_values WHERE source_name = 'weather' GROUP BY ALL
