-- uses: read_staged_status
SELECT run_id, read_snapshot_at AS snapshot_at, nullif(station_id, '') AS station_id,
       read_last_reported_at AS last_reported_at, bikes_available, ebikes_available,
       bikes_disabled, docks_available, docks_disabled, read_is_installed AS is_installed,
       read_is_renting AS is_renting, read_is_returning AS is_returning,
       len(list_filter([
           s.snapshot_at != '' AND read_snapshot_at IS NULL,
           s.last_reported_at != '' AND read_last_reported_at IS NULL,
           s.is_installed != '' AND read_is_installed IS NULL,
           s.is_renting != '' AND read_is_renting IS NULL,
           s.is_returning != '' AND read_is_returning IS NULL
       ], lambda unreadable: unreadable))::INTEGER AS unreadable_values
FROM read_staged_status AS s
