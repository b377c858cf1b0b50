-- uses: attention_top, quality_gate
SELECT * EXCLUDE (station_id) FROM attention_top
WHERE run_id IN (SELECT run_id FROM quality_gate WHERE passed)
