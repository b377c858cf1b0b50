-- Every fact with its health and its place in the UTC calendar.
SELECT *,
       is_installed AND is_renting AND is_returning AS in_service,
       CASE WHEN NOT in_service THEN 'offline'
            WHEN bikes_available <= 3 THEN 'low_bikes'
            WHEN docks_available <= 3 THEN 'low_docks'
            ELSE 'healthy' END AS health_status,
       bikes_disabled::BIGINT + docks_disabled AS disabled_assets,
       epoch_us(snapshot_at) AS micros,
       (micros - epoch_us(last_reported_at)) / 1e6 AS lag_seconds,
       make_timestamp(micros)::DATE AS snapshot_date,
       date_trunc('hour', make_timestamp(micros)) AS clock_hour
FROM fact_station_status
