-- uses: upsert_stations, replace_run_status
SELECT d.* EXCLUDE (change_kind), count(run_id) AS facts,
       coalesce(sum(bikes_available), 0)::BIGINT AS bikes_total,
       max(snapshot_at) AS latest_snapshot_at
FROM upsert_stations AS d LEFT JOIN replace_run_status USING (station_id) GROUP BY ALL
