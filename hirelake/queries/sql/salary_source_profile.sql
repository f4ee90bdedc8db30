SELECT salary_source, count(*) AS job_count,
       min(salary_aed_monthly) FILTER (salary_aed_monthly > 0) AS lowest_pay,
       max(salary_aed_monthly) AS highest_pay,
       count(*) FILTER (salary_aed_monthly = 0) AS zero_pay_jobs,
       starts_with(salary_source, 'imputed') IS TRUE AS is_imputed
FROM jobs
GROUP BY salary_source
