-- uses: known_facts
SELECT snapshot_date,
       CASE grouping(region_id, station_type)
           WHEN 3 THEN 'network' WHEN 1 THEN 'region' ELSE 'region_type' END AS rollup_level,
       region_id, station_type, count(DISTINCT station_id) AS stations, count(*) AS facts,
       count(*) FILTER (health_status = 'healthy') AS healthy,
       count(*) FILTER (health_status = 'low_bikes') AS low_bikes,
       count(*) FILTER (health_status = 'low_docks') AS low_docks,
       count(*) FILTER (health_status = 'offline') AS offline,
       avg(fill_ratio) AS avg_fill_ratio
FROM known_facts
GROUP BY snapshot_date, ROLLUP (region_id, station_type)
