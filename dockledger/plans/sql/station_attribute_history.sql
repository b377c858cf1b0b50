-- uses: accepted_listings
WITH seen AS (
    SELECT station_id, captured_at, last(l.listed ORDER BY run_id) AS listed
    FROM accepted_listings AS l GROUP BY ALL
), changes AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY station_id) AS total
    FROM seen WINDOW in_order AS (PARTITION BY station_id ORDER BY captured_at)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER in_order
)
SELECT station_id, (row_number() OVER in_order)::INTEGER AS version_number, listed.*,
       captured_at AS valid_from, lead(captured_at) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, total + 1) - place AS sightings
FROM changes WINDOW in_order AS (PARTITION BY station_id ORDER BY captured_at)
