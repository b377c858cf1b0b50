-- Stations, and whether they lie in the service area.
SELECT *, latitude BETWEEN 40 AND 41.5 AND longitude BETWEEN -75 AND -72.5 AS in_area
FROM dim_station
