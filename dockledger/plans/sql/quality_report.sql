-- uses: placed_stations
WITH runs AS (
    SELECT run_id, count(station_id) AS facts,
           facts - count(DISTINCT station_id) AS repeats, count(in_area) AS known,
           count(*) FILTER (
               least(bikes_available, bikes_disabled, docks_available, docks_disabled) < 0
           ) AS negative,
           count(*) FILTER (NOT in_area) AS outside,
           if(facts = 0, 0, known / facts) AS coverage
    FROM (SELECT run_id FROM loaded_runs)
    FULL JOIN fact_station_status USING (run_id)
    LEFT JOIN placed_stations USING (station_id)
    GROUP BY run_id
)
SELECT run_id, checks.*
FROM runs, LATERAL (VALUES
    (1, 'status_rows_present', facts > 0, facts::DOUBLE, '> 0'),
    (2, 'no_duplicate_station_status', repeats = 0, repeats, '= 0 duplicates'),
    (3, 'no_orphan_station_status', facts = known, facts - known, '= 0 orphans'),
    (4, 'nonnegative_inventory', negative = 0, negative, '= 0 invalid rows'),
    (5, 'valid_station_coordinates', outside = 0, outside, '= 0 outside bounds'),
    (6, 'station_metadata_coverage', coverage >= 0.95, coverage, '>= 95%')
) AS checks(check_order, check_name, passed, observed, expectation)
