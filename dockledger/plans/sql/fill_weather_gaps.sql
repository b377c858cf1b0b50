WITH given AS (
    SELECT run_id, observed_at, latitude, longitude, unnest([1, 2, 3]) AS measure,
           nullif(unnest([temperature_c, precipitation_mm, wind_speed_kmh]), 'NaN') AS reading
    FROM fact_weather
), donors AS (
    SELECT latitude, longitude, measure, observed_at, arg_max(reading, run_id) AS offered
    FROM given WHERE reading IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT g.*,
           coalesce(reading, if(d.observed_at >= g.observed_at - INTERVAL 3 HOUR, offered, NULL))
               AS best
    FROM given AS g ASOF LEFT JOIN donors AS d USING (latitude, longitude, measure, observed_at)
)
SELECT run_id, observed_at, latitude, longitude,
       max(best) FILTER (measure = 1) AS temperature_c,
       max(best) FILTER (measure = 2) AS precipitation_mm,
       max(best) FILTER (measure = 3) AS wind_speed_kmh,
       (count(best) - count(reading))::INTEGER AS filled_measures
FROM filled GROUP BY ALL
