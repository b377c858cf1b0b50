-- uses: known_facts
WITH numbered AS (
    SELECT *, count(*) FILTER (health_status = 'healthy') OVER (
                  PARTITION BY station_id ORDER BY micros DESC, run_id DESC) AS spell
    FROM known_facts
), spells AS (
    SELECT *, min(snapshot_at) OVER own AS constrained_since,
           min(snapshot_at) FILTER (health_status = 'healthy') OVER own AS cleared_at
    FROM numbered WINDOW own AS (PARTITION BY station_id, spell)
)
SELECT station_id, snapshot_at AS raised_at, run_id AS raised_run_id, health_status,
       constrained_since, cleared_at
FROM spells
WHERE health_status != 'healthy' AND micros - epoch_us(constrained_since) >= 7200000000
QUALIFY row_number() OVER (PARTITION BY station_id, spell ORDER BY micros, run_id) = 1
