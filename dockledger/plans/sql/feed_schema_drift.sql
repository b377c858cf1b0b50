-- uses: feed_records
WITH objects AS (
    SELECT *, make_timestamp(epoch_us(captured_at))::DATE AS capture_date,
           count(*) OVER (PARTITION BY capture_date, source_name) AS all_records
    FROM feed_records WHERE json_type(record) = 'OBJECT'
)
SELECT capture_date, source_name, entry.key AS field_name,
       CASE WHEN json_type(entry.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(entry.value) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(entry.value)), 'null') END AS json_type,
       count(*) AS record_count, count(DISTINCT run_id) AS run_count,
       count(*) / max(all_records) AS record_share, min(captured_at) AS first_captured_at
FROM (SELECT *, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS entry FROM objects)
GROUP BY ALL
