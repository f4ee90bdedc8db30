WITH demand AS (
    SELECT title_normalized, skill, count(DISTINCT job_id) AS job_count,
           max(role_jobs) AS role_jobs,
           sum(job_count) OVER (PARTITION BY skill) / (SELECT count(*) FROM jobs) AS overall_share
    FROM (SELECT *, count(*) OVER (PARTITION BY title_normalized) AS role_jobs FROM jobs)
    JOIN (SELECT job_id, skill FROM job_skills WHERE skill <> '') USING (job_id)
    GROUP BY title_normalized, skill
)
SELECT title_normalized, skill,
       row_number() OVER (PARTITION BY title_normalized ORDER BY job_count DESC, skill)::INTEGER
           AS skill_rank,
       job_count, role_jobs, job_count / role_jobs AS share, share / overall_share AS lift
FROM demand
WHERE title_normalized IS NOT NULL AND job_count >= 3
QUALIFY skill_rank <= 10
