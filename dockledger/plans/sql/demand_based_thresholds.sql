-- uses: hourly_readings
WITH steps AS (
    SELECT a.station_id, (hour(a.clock_hour) // 6)::INTEGER AS day_part,
           a.bikes_available::BIGINT AS bikes, a.docks_available::BIGINT AS docks,
           bikes - b.bikes_available AS bike_drop, docks - b.docks_available AS dock_drop
    FROM hourly_readings AS a
    JOIN hourly_readings AS b
      ON b.station_id = a.station_id AND b.clock_hour = a.clock_hour + INTERVAL 1 HOUR
    WHERE a.in_service AND b.in_service AND a.station_id IN (SELECT station_id FROM dim_station)
), derived AS (
    SELECT station_id, day_part, count(*) AS step_count,
           if(step_count >= 10, (9 * step_count + 9) // 10, NULL) AS place,
           greatest(3, list(bike_drop ORDER BY bike_drop)[place]) AS low_bike_threshold,
           greatest(3, list(dock_drop ORDER BY dock_drop)[place]) AS low_dock_threshold
    FROM steps GROUP BY station_id, day_part
)
SELECT station_id, day_part, step_count, low_bike_threshold, low_dock_threshold,
       count(*) FILTER (bikes > 3 AND docks > 3
                        AND (bikes <= low_bike_threshold OR docks <= low_dock_threshold))
           AS newly_constrained
FROM steps JOIN derived USING (station_id, day_part) GROUP BY ALL
