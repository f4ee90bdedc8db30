-- uses: job_facts
WITH trends AS (
    SELECT sector, company_key, count(*) FILTER (is_current) AS current_count,
           count(*) FILTER (is_prior) AS prior_count, current_count - prior_count AS absolute_growth
    FROM job_facts
    WHERE sector IS NOT NULL AND company_key IS NOT NULL
    GROUP BY sector, company_key
)
SELECT sector, company_key, (row_number() OVER ranking)::INTEGER AS growth_rank,
       current_count, prior_count, absolute_growth
FROM trends
WHERE absolute_growth > 0
WINDOW ranking AS (
    PARTITION BY sector ORDER BY absolute_growth DESC, current_count DESC, company_key
)
QUALIFY growth_rank <= 10
