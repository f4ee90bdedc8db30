SELECT 'jsearch' AS source, seq, landed_at,
       coalesce(job_id, '') AS job_id,
       trim(coalesce(job_title, ''), $SPACES) AS title,
       trim(coalesce(employer_name, ''), $SPACES) AS company,
       trim(coalesce(job_city, ''), $SPACES) AS city,
       job_description AS description,
       trim(coalesce(job_employment_type, ''), $SPACES) AS employment_type,
       coalesce(job_is_remote, false) AS remote,
       job_min_salary AS salary_min,
       job_max_salary AS salary_max,
       upper(coalesce(nullif(job_salary_currency, ''), 'USD')) AS salary_currency,
       job_posted_at_datetime_utc AS posted_text,
       job_apply_link AS apply_link
FROM flat_feed
UNION ALL
SELECT 'adzuna', seq, landed_at,
       'adzuna_' || coalesce(id, ''),
       trim(coalesce(title, ''), $SPACES),
       trim(coalesce(company.display_name, ''), $SPACES),
       coalesce(location.display_name, ''),
       description,
       trim(coalesce(contract_time, ''), $SPACES),
       false, salary_min, salary_max, 'AED', created, redirect_url
FROM nested_feed
