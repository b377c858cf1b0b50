-- uses: known_facts
SELECT *, round(100 * stations / sum(stations) OVER (PARTITION BY run_id) * 10) / 10 AS station_pct,
       row_number() OVER (PARTITION BY run_id ORDER BY stations DESC, health_status)::INTEGER
           AS status_rank
FROM (SELECT run_id, health_status, count(*) AS stations FROM known_facts GROUP BY ALL)
