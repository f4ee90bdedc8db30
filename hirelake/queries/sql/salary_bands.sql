-- uses: job_facts
SELECT title_normalized, emirate, sector, seniority_band, salary_source,
       round(avg(pay))::BIGINT AS avg_salary_aed,
       round_even(quantile_cont(pay, 0.25), 0)::BIGINT AS p25_aed,
       round_even(quantile_cont(pay, 0.5), 0)::BIGINT AS median_aed,
       round_even(quantile_cont(pay, 0.75), 0)::BIGINT AS p75_aed,
       count(*) AS sample_size, if(salary_source = 'reported', 100, 0) AS pct_reported
FROM job_facts
WHERE pay BETWEEN 2000 AND 200000
GROUP BY ALL
HAVING sample_size > 1
