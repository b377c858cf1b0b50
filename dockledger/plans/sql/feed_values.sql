-- Each field of a station record, and at position 0 of a document, read as every type.
-- uses: feed_records, raw_documents
WITH objects AS (
    SELECT run_id, source_name, feed_position, '' AS prefix, record FROM feed_records
    UNION ALL
    SELECT run_id, source_name, 0, unnest(['', 'current.']),
           unnest([content, json_extract(content, '$.current')])
    FROM raw_documents SEMI JOIN raw_manifests USING (run_id) WHERE document_kind = 'object'
), fields AS (
    SELECT run_id, source_name, feed_position, prefix || entry.key AS field,
           json_type(entry.value) AS kind, nullif(entry.value ->> '$', '') AS spelt
    FROM (SELECT *, unnest(list_append(map_entries(
              if(json_type(record) = 'OBJECT', record, '{}')::MAP(VARCHAR, JSON)), NULL)) AS entry
          FROM objects)
)
SELECT *, kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') AS whole,
       if(whole, spelt, NULL) AS as_text,
       try_cast(if(whole AND regexp_full_match(spelt, '-?\d+'), spelt, NULL) AS INTEGER)
           AS as_count,
       if(regexp_full_match(spelt, '-?\d+(\.\d+)?([eE][+-]?\d+)?'), spelt, NULL) AS numeral,
       try_cast(numeral AS DOUBLE) AS as_number,
       make_timestamptz((if(as_number >= -62135596800 AND as_number < 253402300800, numeral, NULL)
                         ::DECIMAL(30, 6) * 1000000)::BIGINT) AS as_instant,
       if((whole OR kind = 'BOOLEAN') AND lower(spelt) IN ('1', '0', 'true', 'false'),
          lower(spelt) IN ('1', 'true'), NULL) AS as_flag,
       if(regexp_full_match(spelt, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?'),
          try_strptime(spelt, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']), NULL) AS as_wall_clock
FROM fields
