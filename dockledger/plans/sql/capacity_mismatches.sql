-- uses: known_facts
WITH totals AS (
    SELECT *, disabled_assets + bikes_available + docks_available AS total,
           count(*) OVER (PARTITION BY station_id, total) AS frequency
    FROM known_facts
)
SELECT station_id, capacity, count(*) AS facts,
       sum((total > capacity)::INTEGER)::BIGINT AS over_capacity,
       sum((total < capacity)::INTEGER)::BIGINT AS under_capacity,
       count(*) FILTER (ebikes_available > bikes_available) AS ebikes_over_bikes,
       last(total ORDER BY frequency, total) AS usual_total,
       CASE WHEN coalesce(capacity, 0) <= 0 THEN 'undeclared'
            WHEN usual_total > capacity THEN 'understated'
            WHEN usual_total < capacity THEN 'overstated' ELSE 'consistent' END AS verdict
FROM totals GROUP BY station_id, capacity
