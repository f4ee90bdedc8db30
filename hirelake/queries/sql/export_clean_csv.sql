SELECT * EXCLUDE (fetched_at, last_seen_at) REPLACE (
           nullif(job_id, '') AS job_id,
           nullif(source, '') AS source,
           nullif(title, '') AS title,
           nullif(title_normalized, '') AS title_normalized,
           nullif(company, '') AS company,
           nullif(city, '') AS city,
           nullif(emirate, '') AS emirate,
           nullif(sector, '') AS sector,
           nullif(seniority_band, '') AS seniority_band,
           nullif(employment_type, '') AS employment_type,
           nullif(salary_currency, '') AS salary_currency,
           nullif(salary_source, '') AS salary_source,
           nullif(company_size_band, '') AS company_size_band,
           nullif(company_hq_country, '') AS company_hq_country,
           nullif(company_industry, '') AS company_industry,
           nullif(enrichment_source, '') AS enrichment_source,
           nullif(apply_link, '') AS apply_link,
           nullif(run_id, '') AS run_id
       ),
       (SELECT count(*) FROM job_skills WHERE job_id = nullif(jobs.job_id, '')) AS tag_count
FROM jobs
