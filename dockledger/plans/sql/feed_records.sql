-- Each station record of the runs that have a manifest.
-- uses: raw_documents
SELECT run_id, source_name, captured_at, unnest(records) AS record,
       generate_subscripts(records, 1)::INTEGER AS feed_position
FROM raw_documents JOIN raw_manifests USING (run_id)
WHERE source_name IN ('station_information', 'station_status')
