-- uses: known_facts
SELECT station_id, if(isodow(snapshot_date) >= 6, 'weekend', 'weekday') AS day_type,
       hour(clock_hour)::INTEGER AS hour_of_day, count(*) AS facts,
       avg(bikes_available) AS avg_bikes, avg(docks_available) AS avg_docks,
       median(bikes_available::DOUBLE) AS median_bikes,
       count(*) FILTER (health_status = 'low_bikes') / count(*) AS low_bikes_share,
       count(*) FILTER (health_status = 'low_docks') / count(*) AS low_docks_share,
       count(*) FILTER (health_status = 'offline') / count(*) AS offline_share
FROM known_facts GROUP BY ALL
