-- uses: job_facts
SELECT company, emirate, sector, company_size_band, is_mnc, company_hq_country,
       count(*) AS open_roles, round(avg(pay))::BIGINT AS avg_salary_aed,
       count(DISTINCT week_start) AS active_weeks,
       round(avg((10 * glassdoor_rating)::INTEGER)) / 10 AS avg_glassdoor_rating,
       round(10 * open_roles / nullif(active_weeks, 0)) / 10 AS hiring_intensity
FROM job_facts
WHERE company <> ''
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY open_roles DESC, 1, 2, 3, 4, 5, 6
LIMIT 100
