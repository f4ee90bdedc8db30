WITH per_id AS (
    SELECT job_id, count(j.job_id) > 0 AS in_jobs, max(skills_count) AS skills_count,
           count(t.id) AS tag_rows, count(DISTINCT nullif(skill, '')) AS distinct_skills,
           count(t.id) FILTER (j.job_id IS NOT NULL AND (
               t.emirate IS DISTINCT FROM j.emirate
               OR t.salary_aed_monthly IS DISTINCT FROM j.salary_aed_monthly
           )) AS stale_tags
    FROM jobs j FULL JOIN (FROM job_skills WHERE job_id IS NOT NULL) t USING (job_id)
    GROUP BY job_id
)
SELECT * FROM per_id
WHERE NOT in_jobs OR distinct_skills <> coalesce(skills_count, 0)
   OR tag_rows > distinct_skills OR stale_tags > 0
