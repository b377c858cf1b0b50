-- uses: accepted_listings
WITH incoming AS (
    SELECT station_id, last(l.listed ORDER BY captured_at, run_id) AS listed,
           min(captured_at) AS earliest, max(captured_at) AS latest
    FROM accepted_listings AS l GROUP BY ALL
), merged AS (
    SELECT *,
           struct_pack(station_name, latitude, longitude, capacity, region_id, station_type) AS kept
    FROM dim_station FULL JOIN incoming USING (station_id)
)
SELECT station_id, unnest(coalesce(listed, kept)),
       coalesce(first_seen_at, earliest) AS first_seen_at,
       coalesce(latest, last_seen_at) AS last_seen_at,
       CASE WHEN merged.first_seen_at IS NULL THEN 'inserted'
            WHEN latest IS NULL THEN 'retained'
            WHEN listed IS DISTINCT FROM kept THEN 'updated' ELSE 'refreshed' END AS change_kind
FROM merged
