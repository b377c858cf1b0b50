-- Whole metres between any two stations of the service area, up to 500.
-- uses: placed_stations
SELECT a.station_id AS here, b.station_id AS there,
       round(2 * 6371000 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2)))::INTEGER AS distance_m
FROM (FROM placed_stations WHERE in_area) AS a
JOIN (FROM placed_stations WHERE in_area) AS b
  ON b.longitude BETWEEN a.longitude - 0.01 AND a.longitude + 0.01
WHERE distance_m <= 500
