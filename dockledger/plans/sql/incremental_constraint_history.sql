-- uses: upsert_stations, replace_run_status
SELECT station_name, count(*) AS snapshots,
       round(count(*) FILTER (NOT (is_installed AND is_renting AND is_returning)
                              OR least(bikes_available, docks_available) <= 3)
             / count(*) * 1000) / 1000 AS constrained_share,
       round(sum(bikes_available) / count(*) * 10) / 10 AS avg_bikes,
       round(sum(docks_available) / count(*) * 10) / 10 AS avg_docks
FROM replace_run_status JOIN upsert_stations USING (station_id)
GROUP BY ALL
HAVING snapshots >= 3
