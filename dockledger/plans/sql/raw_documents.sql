-- Each landed file with its kind, its object, and its list of station records.
SELECT run_id, source_name,
       CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN regexp_matches(body, '^[ \t\r\n]*\{') THEN 'object'
            ELSE 'not_object' END AS document_kind,
       if(document_kind = 'object', body, NULL)::JSON AS content,
       if(json_type(content, '$.data.stations') = 'ARRAY',
          json_extract(content, '$.data.stations[*]'), NULL) AS records
FROM raw_files
