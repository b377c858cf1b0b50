-- uses: accepted_runs
SELECT run_id, observed_at, latitude, longitude, temperature_c, precipitation_mm, wind_speed_kmh
FROM fact_weather ANTI JOIN accepted_runs USING (run_id)
UNION ALL BY NAME
SELECT * REPLACE (try_strptime(observed_at, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS observed_at)
FROM staged_weather SEMI JOIN accepted_runs USING (run_id)
