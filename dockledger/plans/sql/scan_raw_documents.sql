-- uses: raw_documents
SELECT run_id, source_name, document_kind, len(records) AS station_records FROM raw_documents
