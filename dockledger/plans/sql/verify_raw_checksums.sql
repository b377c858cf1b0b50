WITH entries AS (
    SELECT run_id, entry.source_name, entry.size_bytes, entry.sha256 AS digest, place
    FROM raw_manifests, unnest(sources) WITH ORDINALITY AS listed(entry, place)
    WHERE entry.source_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, entry.source_name ORDER BY place) = 1
)
SELECT run_id, source_name,
       CASE WHEN run_id NOT IN (SELECT run_id FROM raw_manifests) THEN 'no_manifest'
            WHEN place IS NULL THEN 'unlisted'
            WHEN body IS NULL THEN 'file_missing'
            WHEN size_bytes IS DISTINCT FROM strlen(body) THEN 'size_mismatch'
            WHEN lower(digest) IS DISTINCT FROM sha256(body) THEN 'digest_mismatch'
            ELSE 'ok' END AS verdict,
       size_bytes AS expected_bytes, strlen(body) AS actual_bytes, sha256(body) AS actual_sha256
FROM raw_files FULL JOIN entries USING (run_id, source_name)
