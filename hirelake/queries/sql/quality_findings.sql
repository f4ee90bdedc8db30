-- uses: validate_and_stage, line_contents
WITH findings (run_id, check_name) AS (
    SELECT run_id, if(trim(job_id, $SPACES) <> '', 'duplicate_job_id', 'null_job_id')
    FROM clean_batches ANTI JOIN validate_and_stage USING (line_no)
    UNION ALL SELECT run_id, 'null_title' FROM validate_and_stage WHERE coalesce(title, '') = ''
    UNION ALL SELECT run_id, 'null_company' FROM validate_and_stage WHERE coalesce(company, '') = ''
    UNION ALL SELECT run_id, 'null_emirate' FROM validate_and_stage WHERE emirate IS NULL
    UNION ALL SELECT run_id, 'salary_outlier' FROM validate_and_stage WHERE dq_status = 'warning'
    UNION ALL
    SELECT run_id, 'cross_source_duplicates'
    FROM validate_and_stage JOIN line_contents USING (line_no)
    GROUP BY run_id, content HAVING count(*) > 1
)
SELECT run_id, check_name, if(check_name = 'null_job_id', 'error', 'warning') AS severity,
       count(*) AS affected
FROM findings
GROUP BY ALL
