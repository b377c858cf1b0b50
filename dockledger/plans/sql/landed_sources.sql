-- Each capture's three sources, with their outcome and the file that the run ends up with.
WITH captures AS (
    SELECT DISTINCT * REPLACE (
        coalesce(nullif(run_id, ''),
                 strftime(make_timestamp(epoch_us(captured_at)), '%Y%m%dT%H%M%SZ')) AS run_id)
    FROM feed_captures
), files AS (
    SELECT run_id, map(list(source_name), list(body)) AS given FROM raw_files GROUP BY ALL
), first_step AS (
    SELECT *, regexp_full_match(run_id, '[A-Za-z0-9][A-Za-z0-9._-]*') AS reaches_1,
           coalesce(given['station_information'],
                    arg_min(station_information, (captured_at, capture_id)) FILTER (reaches_1)
                        OVER (PARTITION BY run_id)) AS file_1
    FROM captures LEFT JOIN files USING (run_id)
), second_step AS (
    SELECT *, (reaches_1 AND station_information = file_1) IS TRUE AS reaches_2,
           coalesce(given['station_status'],
                    arg_min(station_status, (captured_at, capture_id)) FILTER (reaches_2)
                        OVER (PARTITION BY run_id)) AS file_2
    FROM first_step
), third_step AS (
    SELECT *, (reaches_2 AND station_status = file_2) IS TRUE AS reaches_3,
           coalesce(given['weather'],
                    arg_min(weather, (captured_at, capture_id)) FILTER (reaches_3)
                        OVER (PARTITION BY run_id)) AS file_3
    FROM second_step
)
SELECT capture_id, run_id, captured_at, source_mode, source_order, source_name, url, body,
       CASE WHEN NOT reaches_1 THEN 'invalid_run_id'
            WHEN NOT reached THEN 'skipped'
            WHEN offered IS NULL THEN 'missing'
            WHEN offered != body THEN 'conflict'
            WHEN given[source_name] IS NULL AND 1 = count(offered) FILTER (reached) OVER (
                PARTITION BY run_id, source_name ORDER BY captured_at, capture_id) THEN 'new'
            ELSE 'identical' END AS outcome,
       (reaches_3 AND weather = file_3) IS TRUE AS complete
FROM third_step, LATERAL (VALUES
    (1, 'station_information', information_url, station_information, reaches_1, file_1),
    (2, 'station_status', status_url, station_status, reaches_2, file_2),
    (3, 'weather', weather_url, weather, reaches_3, file_3)
) AS sources(source_order, source_name, url, offered, reached, body)
