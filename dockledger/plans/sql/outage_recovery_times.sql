-- uses: known_facts
WITH changes AS (
    SELECT * FROM known_facts
    QUALIFY in_service != lag(in_service, 1, true) OVER (
        PARTITION BY station_id ORDER BY micros, run_id)
), durations AS (
    SELECT *, (lead(micros) OVER (PARTITION BY station_id ORDER BY micros, run_id) - micros) / 1e6
                  AS lasted
    FROM changes QUALIFY NOT in_service
)
SELECT region_id, count(*) AS outages, count(*) - count(lasted) AS unresolved,
       count(DISTINCT station_id) AS stations, avg(lasted) AS mean_seconds,
       list(lasted ORDER BY lasted NULLS LAST)[(count(lasted) + 1) // 2] AS p50_seconds,
       list(lasted ORDER BY lasted NULLS LAST)[(9 * count(lasted) + 9) // 10] AS p90_seconds
FROM durations GROUP BY region_id
