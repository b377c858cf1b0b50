-- uses: known_facts
WITH states AS (
    SELECT *, clock_hour + to_hours(ahead) AS full_hour
    FROM known_facts, unnest([0, 1, 2, 3]) AS hours(ahead)
    WHERE epoch_us(full_hour) - micros BETWEEN 0 AND 10799999999
    QUALIFY row_number() OVER (
        PARTITION BY station_id, full_hour ORDER BY micros DESC, run_id DESC) = 1
)
SELECT full_hour AT TIME ZONE 'UTC' AS as_of, region_id, count(*) AS stations,
       sum(bikes_available)::BIGINT AS bikes, sum(ebikes_available)::BIGINT AS ebikes,
       sum(docks_available)::BIGINT AS docks, sum(disabled_assets)::BIGINT AS disabled_assets,
       count(*) FILTER (ebikes_available <= 0) AS stations_without_ebikes
FROM states GROUP BY ALL
