-- uses: known_facts
SELECT run_id, snapshot_at, station_id, station_name, f.latitude, f.longitude, capacity,
       bikes_available, ebikes_available, docks_available, bikes_disabled, docks_disabled,
       is_renting, is_returning, temperature_c, precipitation_mm, wind_speed_kmh,
       health_status, fill_ratio AS bike_fill_ratio
FROM known_facts AS f LEFT JOIN fact_weather USING (run_id)
