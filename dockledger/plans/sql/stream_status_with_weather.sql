-- uses: known_facts
SELECT run_id, max(snapshot_at) AS snapshot_at, count(*) AS stations,
       count(*) FILTER (health_status != 'healthy') AS constrained,
       observed_at IS NOT NULL AS has_weather, temperature_c, precipitation_mm, wind_speed_kmh
FROM known_facts LEFT JOIN fact_weather USING (run_id) GROUP BY ALL
