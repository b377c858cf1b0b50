-- uses: known_facts, station_distances
WITH short AS (
    SELECT run_id, station_id, health_status FROM known_facts
    WHERE in_area AND health_status IN ('low_bikes', 'low_docks')
), nearest AS (
    SELECT s.run_id, s.station_id, there AS alternative_station_id, distance_m,
           if(s.health_status = 'low_bikes', bikes_available, docks_available)
               AS alternative_available
    FROM short AS s
    JOIN station_distances ON here = s.station_id AND there != here AND distance_m <= 300
    JOIN known_facts AS other ON other.run_id = s.run_id AND other.station_id = there
    WHERE in_service AND alternative_available > 3
    QUALIFY row_number() OVER (PARTITION BY s.run_id, s.station_id ORDER BY distance_m, there) = 1
)
SELECT * FROM short LEFT JOIN nearest USING (run_id, station_id)
