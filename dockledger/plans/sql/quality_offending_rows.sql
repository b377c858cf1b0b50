-- uses: placed_stations
SELECT run_id, station_id, check_name, station_name, latitude, longitude,
       bikes_available, bikes_disabled, docks_available, docks_disabled
FROM fact_station_status LEFT JOIN placed_stations USING (station_id), LATERAL (VALUES
    ('no_orphan_station_status', in_area IS NULL),
    ('nonnegative_inventory',
     least(bikes_available, bikes_disabled, docks_available, docks_disabled) < 0),
    ('valid_station_coordinates', NOT in_area)
) AS checks(check_name, offends)
WHERE offends
