-- uses: placed_stations
WITH listed AS (
    SELECT run_id, station_id,
           bool_and((latitude BETWEEN 40 AND 41.5 AND longitude BETWEEN -75 AND -72.5) IS TRUE)
               AS listed_in_area
    FROM staged_stations GROUP BY ALL
), status AS (
    SELECT * REPLACE (nullif(station_id, '') AS station_id), 1 AS one FROM staged_status
), runs AS (
    SELECT run_id, count(one) AS facts, facts - count(DISTINCT station_id) AS repeats,
           count(coalesce(listed_in_area, in_area)) AS known,
           count(*) FILTER (
               least(bikes_available, bikes_disabled, docks_available, docks_disabled) < 0
           ) AS negative,
           count(*) FILTER (NOT coalesce(listed_in_area, in_area)) AS outside,
           if(facts = 0, 0, known / facts) AS coverage
    FROM staged_runs
    LEFT JOIN status USING (run_id)
    LEFT JOIN listed USING (run_id, station_id)
    LEFT JOIN placed_stations USING (station_id)
    GROUP BY run_id
)
SELECT run_id, checks.*
FROM runs, LATERAL (VALUES
    ('status_rows_present', facts > 0, facts::DOUBLE),
    ('no_duplicate_station_status', repeats = 0, repeats),
    ('no_orphan_station_status', facts = known, facts - known),
    ('nonnegative_inventory', negative = 0, negative),
    ('valid_station_coordinates', outside = 0, outside),
    ('station_metadata_coverage', coverage >= 0.95, coverage)
) AS checks(check_name, passed, observed)
