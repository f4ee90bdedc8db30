WITH marked AS (
    SELECT *, (salary_source = 'reported' AND salary_aed_monthly BETWEEN 2000 AND 200000) IS TRUE
                  AS is_training
    FROM jobs
)
SELECT job_id,
       coalesce(sector, 'Unknown') AS sector,
       coalesce(emirate, 'Unknown') AS emirate,
       coalesce(seniority_band, 'Unknown') AS seniority_band,
       coalesce(employment_type, 'Unknown') AS employment_type,
       coalesce(company_size_band, 'Unknown') AS company_size_band,
       coalesce(skills_count, 0) AS skills_count,
       if(is_mnc, 1, 0) AS is_mnc,
       if(is_training, salary_aed_monthly, NULL) AS label,
       is_training,
       (salary_aed_monthly = 0) IS TRUE AS is_fill_target,
       starts_with(salary_source, 'imputed') IS TRUE AS is_override_target
FROM marked
