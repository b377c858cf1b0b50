-- Classified facts of stations in the dimension, with their attributes.
-- uses: classified_facts, placed_stations
SELECT *, if(capacity > 0, bikes_available / capacity, NULL) AS fill_ratio
FROM classified_facts JOIN placed_stations USING (station_id)
