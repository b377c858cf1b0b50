-- uses: classified_facts
SELECT station_id, count(*) AS facts, count(*) - count(lag_seconds) AS unreported,
       count(*) FILTER (lag_seconds < 0) AS clock_ahead,
       count(*) FILTER (lag_seconds > 3600) AS stale,
       count(*) FILTER (lag_seconds > 3600 AND health_status = 'healthy') AS stale_healthy,
       max(lag_seconds) AS max_lag_seconds, stale / nullif(count(lag_seconds), 0) AS stale_share
FROM classified_facts GROUP BY station_id
