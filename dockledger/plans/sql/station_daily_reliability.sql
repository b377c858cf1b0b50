-- uses: known_facts
WITH spans AS (
    SELECT *, least(lead(micros, 1, micros) OVER (PARTITION BY station_id ORDER BY micros, run_id),
                    micros + 7200000000) AS until
    FROM known_facts
), pieces AS (
    SELECT station_id, health_status, service_date,
           least(until, epoch_us(service_date + 1)) - greatest(micros, epoch_us(service_date))
               AS held
    FROM spans, unnest([snapshot_date, snapshot_date + 1]) AS days(service_date)
)
SELECT station_id, service_date,
       sum(if(health_status = 'healthy', held, 0)) / 1e6 AS healthy_seconds,
       sum(if(health_status = 'low_bikes', held, 0)) / 1e6 AS low_bikes_seconds,
       sum(if(health_status = 'low_docks', held, 0)) / 1e6 AS low_docks_seconds,
       sum(if(health_status = 'offline', held, 0)) / 1e6 AS offline_seconds,
       sum(held) / 1e6 AS covered_seconds, healthy_seconds / covered_seconds AS healthy_share
FROM pieces WHERE held > 0 GROUP BY station_id, service_date
