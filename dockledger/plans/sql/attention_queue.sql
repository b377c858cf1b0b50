-- uses: known_facts
SELECT run_id,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY list_position(['offline', 'low_bikes', 'low_docks'], health_status),
                    disabled_assets DESC, station_name, station_id)::INTEGER AS queue_position,
       station_id, station_name, bikes_available, docks_available, disabled_assets, health_status,
       round(fill_ratio * 100) / 100 AS bike_fill_ratio
FROM known_facts
WHERE health_status != 'healthy'
