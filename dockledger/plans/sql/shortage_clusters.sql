-- uses: known_facts, station_distances
WITH RECURSIVE lasting AS (
    SELECT station_id, count(*) FILTER (health_status != 'healthy') / count(*) AS constrained_share
    FROM known_facts WHERE in_area GROUP BY ALL
    HAVING count(*) >= 3 AND constrained_share >= 0.25
), reach(station_id, reached) AS (
    SELECT station_id, station_id FROM lasting
    UNION
    SELECT station_id, there FROM reach JOIN station_distances ON here = reached
    WHERE distance_m <= 200 AND there IN (SELECT station_id FROM lasting)
)
SELECT station_id, constrained_share, min(reached) AS cluster_id, count(*) AS cluster_size
FROM lasting JOIN reach USING (station_id) GROUP BY ALL
