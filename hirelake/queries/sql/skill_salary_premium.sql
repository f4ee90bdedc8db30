WITH paid AS (
    SELECT job_id, salary_aed_monthly AS pay, avg(salary_aed_monthly) OVER () AS market
    FROM jobs WHERE salary_aed_monthly BETWEEN 2000 AND 200000
)
SELECT skill, sector, emirate, round(avg(pay))::BIGINT AS avg_salary_aed, count(*) AS job_count,
       round(1000 * (avg_salary_aed / max(market) - 1)) / 10 AS salary_premium_pct
FROM job_skills JOIN paid USING (job_id)
GROUP BY 1, 2, 3
HAVING job_count > 2
