-- The station rows of accepted runs, with their attributes as one value.
-- uses: accepted_runs
SELECT run_id, captured_at, station_id,
       struct_pack(station_name, latitude, longitude, capacity, region_id := nullif(region_id, ''),
                   station_type := nullif(station_type, '')) AS listed
FROM staged_stations SEMI JOIN accepted_runs USING (run_id)
