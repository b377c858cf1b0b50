-- The staged runs that break no rule.
-- uses: load_violations
SELECT * FROM staged_runs ANTI JOIN load_violations USING (run_id)
