-- uses: job_facts
SELECT grouping(emirate, sector, seniority_band, salary_source)::INTEGER AS rolled_up,
       emirate, sector, seniority_band, salary_source, count(*) AS job_count,
       count(DISTINCT company_key) AS employers, avg(pay) AS avg_salary_aed,
       median(pay) AS median_aed
FROM job_facts
GROUP BY CUBE (emirate, sector, seniority_band, salary_source)
HAVING job_count > 0
