-- Stored jobs with what the reports derive from them, as of 2026-04-21.
SELECT *, if(salary_aed_monthly > 0, salary_aed_monthly, NULL) AS pay,
       posted_at >= TIMESTAMPTZ '2026-03-22 00:00:00Z' AS is_current,
       posted_at BETWEEN TIMESTAMPTZ '2026-02-20 00:00:00Z' AND TIMESTAMPTZ '2026-03-22 00:00:00Z'
           AS is_prior,
       salary_source = 'reported' AND pay BETWEEN 2000 AND 200000 AS is_evidence,
       nullif(lower(trim(company, $SPACES)), '') AS company_key,
       date_trunc('week', posted_at AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC' AS week_start,
       DATE '2026-04-21' - (posted_at AT TIME ZONE 'UTC')::DATE AS age
FROM jobs
