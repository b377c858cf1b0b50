-- The wording of the message is left out.
-- uses: quality_report
SELECT run_id, bool_and(r.passed) AS passed,
       (count(*) FILTER (NOT r.passed))::INTEGER AS failed_count,
       string_agg(check_name, ',' ORDER BY check_order) FILTER (NOT r.passed) AS failed_checks
FROM quality_report AS r GROUP BY run_id
