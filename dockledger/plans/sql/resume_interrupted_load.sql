-- uses: upsert_stations, replace_run_status, replace_run_weather, replaced_audit
WITH totals(loaded, table_name, row_count, total) AS (
    SELECT false, 'dim_station', count(*), sum(capacity) FROM dim_station UNION ALL
    SELECT true, 'dim_station', count(*), sum(capacity) FROM upsert_stations UNION ALL
    SELECT false, 'fact_station_status', count(*), sum(bikes_available) FROM fact_station_status
    UNION ALL
    SELECT true, 'fact_station_status', count(*), sum(bikes_available) FROM replace_run_status
    UNION ALL
    SELECT false, 'fact_weather', count(*), count(temperature_c) FROM fact_weather UNION ALL
    SELECT true, 'fact_weather', count(*), count(temperature_c) FROM replace_run_weather UNION ALL
    SELECT false, 'loaded_runs', count(*), sum(status_rows) FROM loaded_runs UNION ALL
    SELECT true, 'loaded_runs', count(*), sum(status_rows) FROM replaced_audit
)
SELECT unnest(if(loaded, ['resumed', 'replayed'], ['stopped'])) AS phase, table_name, row_count,
       coalesce(total, 0)::BIGINT AS control_total
FROM totals
