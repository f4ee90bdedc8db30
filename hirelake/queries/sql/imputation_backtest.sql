-- uses: validate_and_stage
WITH truths AS (
    SELECT job_id, arg_min(salary_aed_monthly, line_no) AS truth
    FROM validate_and_stage
    WHERE salary_source = 'reported' AND salary_aed_monthly BETWEEN 2000 AND 200000
    GROUP BY job_id
)
SELECT salary_source, count(*) AS job_count, avg(salary_aed_monthly - truth) AS mean_error,
       avg(abs(salary_aed_monthly - truth)) AS mean_abs_error,
       median(100 * abs(salary_aed_monthly - truth) / truth) AS median_abs_pct
FROM jobs JOIN truths USING (job_id)
WHERE starts_with(salary_source, 'imputed') AND salary_aed_monthly > 0
GROUP BY salary_source
