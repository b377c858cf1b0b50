-- uses: hourly_readings
SELECT *, transitions / sum(transitions) OVER (PARTITION BY hour_of_day, from_status) AS probability
FROM (
    SELECT hour(a.clock_hour)::INTEGER AS hour_of_day, a.health_status AS from_status,
           b.health_status AS to_status, count(*) AS transitions
    FROM hourly_readings AS a
    JOIN hourly_readings AS b
      ON b.station_id = a.station_id AND b.clock_hour = a.clock_hour + INTERVAL 1 HOUR
    WHERE a.station_id IN (SELECT station_id FROM dim_station)
    GROUP BY ALL
)
