-- uses: known_facts
SELECT station_name, count(*) AS snapshots,
       round(count(*) FILTER (health_status != 'healthy') / count(*) * 1000) / 1000
           AS constrained_share,
       round(sum(bikes_available) / count(*) * 10) / 10 AS avg_bikes,
       round(sum(docks_available) / count(*) * 10) / 10 AS avg_docks
FROM known_facts
GROUP BY ALL
HAVING snapshots >= 3
