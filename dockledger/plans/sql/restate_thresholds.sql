-- uses: known_facts
SELECT snapshot_date, health_status AS old_status,
       CASE WHEN NOT in_service THEN 'offline'
            WHEN bikes_available <= 5 THEN 'low_bikes'
            WHEN docks_available <= 2 THEN 'low_docks' ELSE 'healthy' END AS new_status,
       count(*) AS facts, count(DISTINCT station_id) AS stations
FROM known_facts GROUP BY ALL
