-- uses: raw_documents, flatten_stations, flatten_status
WITH first_stations AS (
    SELECT run_id, feed_position, station_id FROM flatten_stations WHERE feed_position <= 200
), kept AS (
    SELECT 'station_information' AS source_name, * FROM first_stations
    UNION ALL
    SELECT 'station_status', run_id, feed_position, station_id
    FROM flatten_status SEMI JOIN first_stations USING (run_id, station_id)
)
SELECT run_id, source_name,
       row_number() OVER (PARTITION BY run_id, source_name ORDER BY feed_position)::INTEGER
           AS sample_position,
       feed_position, station_id
FROM kept
WHERE run_id IN (
    SELECT run_id FROM raw_documents
    WHERE source_name IN ('station_information', 'station_status', 'weather')
    GROUP BY ALL HAVING count(content) = 3)
