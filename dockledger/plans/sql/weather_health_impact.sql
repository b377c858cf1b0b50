-- uses: station_health
SELECT CASE WHEN coalesce(isnan(precipitation_mm), true) THEN 'unknown'
            WHEN precipitation_mm <= 0 THEN 'dry'
            WHEN precipitation_mm < 2.5 THEN 'light' ELSE 'heavy' END AS rain_band,
       CASE WHEN coalesce(isnan(temperature_c), true) THEN 'unknown'
            WHEN temperature_c < 10 THEN 'cold'
            WHEN temperature_c < 20 THEN 'mild' ELSE 'warm' END AS temperature_band,
       CASE WHEN coalesce(isnan(wind_speed_kmh), true) THEN 'unknown'
            WHEN wind_speed_kmh < 20 THEN 'calm' ELSE 'windy' END AS wind_band,
       count(DISTINCT run_id) AS run_count, count(*) AS facts,
       count(*) FILTER (health_status = 'low_bikes') / count(*) AS low_bikes_share,
       count(*) FILTER (health_status = 'low_docks') / count(*) AS low_docks_share,
       count(*) FILTER (health_status = 'offline') / count(*) AS offline_share,
       avg(bikes_available) AS avg_bikes
FROM station_health GROUP BY ALL
