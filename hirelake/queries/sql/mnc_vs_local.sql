-- uses: job_facts
SELECT if(is_mnc, 'MNC', 'Local / Regional') AS company_type, sector, emirate,
       count(*) AS job_count, round(avg(pay))::BIGINT AS avg_salary_aed,
       round(avg(10 * skills_count)) / 10 AS avg_skills_required
FROM job_facts
WHERE is_mnc IS NOT NULL
GROUP BY ALL
