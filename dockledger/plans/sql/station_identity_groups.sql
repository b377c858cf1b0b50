-- uses: station_distances
WITH RECURSIVE named AS (
    SELECT station_id,
           trim(regexp_replace(
               translate(station_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_name
    FROM dim_station
), links AS (
    SELECT here, there FROM station_distances
    JOIN named AS a ON a.station_id = here JOIN named AS b ON b.station_id = there
    WHERE distance_m <= if(a.plain_name = b.plain_name, 50, 5)
), reach(origin, reached) AS (
    SELECT station_id, station_id FROM dim_station
    UNION
    SELECT origin, there FROM reach JOIN links ON here = reached
)
SELECT origin AS station_id,
       first(d.station_id ORDER BY first_seen_at, d.station_id) AS site_id,
       first(station_name ORDER BY first_seen_at, d.station_id) AS site_name,
       count(*) AS site_stations
FROM reach JOIN dim_station AS d ON d.station_id = reached GROUP BY origin
