-- uses: quality_findings
SELECT run_id,
       count(*) FILTER (dq_status = 'valid') AS rows_valid,
       count(*) FILTER (dq_status = 'warning') AS rows_warning,
       count(*) FILTER (severity = 'error') AS error_issues,
       count(*) FILTER (severity = 'warning') AS warning_issues
FROM (FROM validate_and_stage UNION ALL BY NAME FROM quality_findings)
GROUP BY run_id
