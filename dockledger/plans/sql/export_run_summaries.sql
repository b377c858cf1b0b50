-- uses: quality_gate, known_facts
SELECT run_id, count(station_id) AS station_count,
       count(*) FILTER (health_status = 'healthy') AS healthy,
       count(*) FILTER (health_status = 'low_bikes') AS low_bikes,
       count(*) FILTER (health_status = 'low_docks') AS low_docks,
       count(*) FILTER (health_status = 'offline') AS offline,
       passed AS exported
FROM quality_gate LEFT JOIN known_facts USING (run_id) GROUP BY ALL
