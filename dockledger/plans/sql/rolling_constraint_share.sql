-- uses: known_facts
WITH days AS (
    SELECT station_id, snapshot_date, count(*) AS facts,
           count(*) FILTER (health_status != 'healthy') AS constrained
    FROM known_facts GROUP BY ALL
), lookback AS (
    SELECT station_id, d.snapshot_date, d.snapshot_date - e.snapshot_date AS ago,
           e.facts, e.constrained
    FROM days AS d JOIN days AS e USING (station_id) WHERE ago BETWEEN 0 AND 13
), pooled AS (
    SELECT station_id, snapshot_date,
           (sum(facts) FILTER (ago < 7))::BIGINT AS week_facts,
           sum(constrained) FILTER (ago < 7) / week_facts AS week_share,
           coalesce(sum(facts) FILTER (ago >= 7), 0)::BIGINT AS prior_facts,
           sum(constrained) FILTER (ago >= 7) / prior_facts AS prior_share
    FROM lookback GROUP BY station_id, snapshot_date
)
SELECT *, CASE WHEN week_facts < 3 OR prior_facts < 3 THEN 'unknown'
               WHEN week_share > prior_share THEN 'worse'
               WHEN week_share < prior_share THEN 'better' ELSE 'level' END AS trend
FROM pooled
