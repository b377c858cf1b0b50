-- uses: classified_facts
WITH steps AS (
    SELECT station_id, snapshot_date, bikes_available::BIGINT + bikes_disabled AS stock,
           in_service AND bikes_available >= 0 AND bikes_disabled >= 0 AS usable,
           stock - lag(stock) OVER in_order AS change
    FROM classified_facts WINDOW in_order AS (PARTITION BY station_id ORDER BY micros, run_id)
    QUALIFY usable AND lag(usable) OVER in_order
        AND micros - lag(micros) OVER in_order BETWEEN 1 AND 7200000000
)
SELECT station_id, snapshot_date AS flow_date, count(*) AS step_count,
       sum(if(change BETWEEN 1 AND 9, change, 0))::BIGINT AS arrivals,
       sum(if(change BETWEEN -9 AND -1, -change, 0))::BIGINT AS departures,
       count(*) FILTER (abs(change) >= 10) AS truck_moves,
       sum(if(change >= 10, change, 0))::BIGINT AS bikes_delivered,
       sum(if(change <= -10, -change, 0))::BIGINT AS bikes_collected
FROM steps GROUP BY ALL
