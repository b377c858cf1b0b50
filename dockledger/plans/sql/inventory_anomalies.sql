-- uses: classified_facts
WITH centred AS (
    SELECT *, median(bikes_available::DOUBLE) OVER alike AS median_bikes
    FROM classified_facts WHERE in_service
    WINDOW alike AS (PARTITION BY station_id, hour(clock_hour))
    QUALIFY count(*) OVER alike >= 8
)
SELECT run_id, station_id, snapshot_at, bikes_available, median_bikes,
       median(abs(bikes_available - median_bikes)) OVER (PARTITION BY station_id, hour(clock_hour))
           AS median_deviation,
       (bikes_available - median_bikes) / greatest(median_deviation, 2) AS score
FROM centred QUALIFY abs(score) > 4
