-- uses: read_staged_status
WITH cells(run_id, table_name, column_name, given, readable) AS (
    SELECT run_id, 'staged_stations', cell.*, true FROM staged_stations, LATERAL (VALUES
        ('station_id', station_id), ('station_name', station_name),
        ('latitude', latitude::VARCHAR), ('longitude', longitude::VARCHAR)) AS cell
    UNION ALL
    SELECT run_id, 'staged_status', cell.* FROM read_staged_status, LATERAL (VALUES
        ('station_id', station_id, true),
        ('snapshot_at', snapshot_at, read_snapshot_at IS NOT NULL),
        ('last_reported_at', last_reported_at, read_last_reported_at IS NOT NULL),
        ('bikes_available', bikes_available::VARCHAR, true),
        ('ebikes_available', ebikes_available::VARCHAR, true),
        ('bikes_disabled', bikes_disabled::VARCHAR, true),
        ('docks_available', docks_available::VARCHAR, true),
        ('docks_disabled', docks_disabled::VARCHAR, true),
        ('is_installed', is_installed, read_is_installed IS NOT NULL),
        ('is_renting', is_renting, read_is_renting IS NOT NULL),
        ('is_returning', is_returning, read_is_returning IS NOT NULL)) AS cell
    UNION ALL
    SELECT run_id, 'staged_weather', cell.* FROM staged_weather, LATERAL (VALUES
        ('observed_at', observed_at,
         regexp_full_match(observed_at, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?')
         AND try_strptime(observed_at, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL),
        ('latitude', latitude::VARCHAR, true), ('longitude', longitude::VARCHAR, true)) AS cell
), broken(run_id, table_name, rule_name, column_name, violations) AS (
    SELECT run_id, table_name, 'required_null', column_name, count(*) FROM cells
    WHERE coalesce(given, '') = '' AND column_name != 'last_reported_at' GROUP BY ALL
    UNION ALL
    SELECT run_id, table_name, 'unreadable', column_name, count(*) FROM cells
    WHERE given != '' AND NOT readable GROUP BY ALL
    UNION ALL
    SELECT run_id, table_name, 'duplicate_key', '*', count(*) - count(DISTINCT given) FROM cells
    WHERE given != '' AND column_name = 'station_id' GROUP BY ALL
    UNION ALL
    SELECT run_id, table_name, 'no_rows', '*', 1
    FROM (SELECT run_id,
                 unnest(['staged_stations', 'staged_status', 'staged_weather']) AS table_name
          FROM staged_runs)
    ANTI JOIN cells USING (run_id, table_name)
)
SELECT * FROM broken SEMI JOIN staged_runs USING (run_id) WHERE violations > 0
