-- uses: known_facts
SELECT clock_hour AT TIME ZONE 'UTC' AS window_start, region_id, count(*) AS facts,
       count(*) FILTER (health_status = 'healthy') AS healthy,
       count(*) FILTER (health_status = 'low_bikes') AS low_bikes,
       count(*) FILTER (health_status = 'low_docks') AS low_docks,
       count(*) FILTER (health_status = 'offline') AS offline,
       avg(bikes_available) AS avg_bikes
FROM known_facts GROUP BY ALL
