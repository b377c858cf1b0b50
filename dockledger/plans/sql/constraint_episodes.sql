-- uses: known_facts
WITH marked AS (
    SELECT *, (lag(health_status) OVER in_order = health_status
               AND micros - lag(micros) OVER in_order <= 7200000000) IS NOT TRUE AS opens,
           lead(snapshot_at) OVER in_order AS next_at,
           CASE WHEN next_at IS NULL THEN 'open'
                WHEN epoch_us(next_at) - micros > 7200000000 THEN 'gap'
                ELSE lead(health_status) OVER in_order END AS ending
    FROM known_facts WINDOW in_order AS (PARTITION BY station_id ORDER BY micros, run_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY micros, run_id)
                  AS episode_number
    FROM marked WHERE health_status != 'healthy'
)
SELECT station_id, episode_number, health_status, min(snapshot_at) AS started_at,
       max(snapshot_at) AS last_seen_at, count(*) AS facts,
       last(ending ORDER BY micros, run_id) AS ended_by,
       if(ended_by IN ('open', 'gap'), NULL, max(next_at)) AS ended_at
FROM numbered GROUP BY station_id, episode_number, health_status
