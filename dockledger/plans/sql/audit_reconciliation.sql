SELECT run_id,
       status_rows AS audited_status_rows, coalesce(facts, 0) AS stored_status_rows,
       weather_rows AS audited_weather_rows, coalesce(observations, 0) AS stored_weather_rows,
       (epoch_us(loaded_at) - epoch_us(newest)) / 1e6 AS load_delay_seconds,
       CASE WHEN loaded_at IS NULL THEN 'unaudited'
            WHEN status_rows != stored_status_rows THEN 'status_mismatch'
            WHEN weather_rows != stored_weather_rows THEN 'weather_mismatch'
            WHEN load_delay_seconds > 3600 THEN 'late' ELSE 'ok' END AS verdict
FROM loaded_runs
FULL JOIN (SELECT run_id, count(*) AS facts, max(snapshot_at) AS newest
           FROM fact_station_status GROUP BY ALL) USING (run_id)
FULL JOIN (SELECT run_id, count(*) AS observations FROM fact_weather GROUP BY ALL) USING (run_id)
