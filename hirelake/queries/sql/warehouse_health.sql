-- uses: job_facts
SELECT count(*) AS total_jobs,
       count(*) FILTER (source = 'jsearch') AS jsearch_jobs,
       count(*) FILTER (source = 'adzuna') AS adzuna_jobs,
       round(avg(if(pay > 0, 1000, 0))) / 10 AS pct_salary_filled,
       round(avg(if(salary_source = 'reported', 1000, 0))) / 10 AS pct_salary_reported,
       round(avg(if(starts_with(salary_source, 'imputed'), 1000, 0))) / 10 AS pct_salary_imputed,
       round(avg(10 * completeness_score)) / 10 AS avg_completeness_score,
       round(avg(10 * skills_count)) / 10 AS avg_skills_per_job,
       max(posted_at) AS newest_posting,
       min(posted_at) AS oldest_posting,
       round(avg(age))::BIGINT AS avg_days_since_posted,
       count(DISTINCT company) AS unique_companies,
       count(DISTINCT emirate) AS unique_emirates
FROM job_facts
