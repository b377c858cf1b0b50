-- uses: accepted_runs, conform_staged_status
WITH compared AS (
    SELECT run_id, station_id, o.bikes_available AS old_bikes, n.bikes_available AS new_bikes,
           concat_ws(',',
               if(o.snapshot_at != n.snapshot_at, 'snapshot_at', NULL),
               if(o.last_reported_at IS DISTINCT FROM n.last_reported_at, 'last_reported_at', NULL),
               if(o.bikes_available != n.bikes_available, 'bikes_available', NULL),
               if(o.ebikes_available != n.ebikes_available, 'ebikes_available', NULL),
               if(o.bikes_disabled != n.bikes_disabled, 'bikes_disabled', NULL),
               if(o.docks_available != n.docks_available, 'docks_available', NULL),
               if(o.docks_disabled != n.docks_disabled, 'docks_disabled', NULL),
               if(o.is_installed != n.is_installed, 'is_installed', NULL),
               if(o.is_renting != n.is_renting, 'is_renting', NULL),
               if(o.is_returning != n.is_returning, 'is_returning', NULL)) AS differing
    FROM fact_station_status AS o FULL JOIN conform_staged_status AS n USING (run_id, station_id)
    WHERE run_id IN (SELECT run_id FROM accepted_runs
                     INTERSECT SELECT run_id FROM fact_station_status)
)
SELECT run_id, station_id,
       CASE WHEN old_bikes IS NULL THEN 'added' WHEN new_bikes IS NULL THEN 'removed'
            WHEN differing != '' THEN 'changed' ELSE 'unchanged' END AS change_kind,
       if(change_kind = 'changed', differing, NULL) AS changed_columns, old_bikes, new_bikes
FROM compared
