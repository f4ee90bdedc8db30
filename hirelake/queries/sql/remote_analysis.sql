-- uses: job_facts
SELECT sector, emirate, seniority_band, remote, count(*) AS job_count,
       round(avg(pay))::BIGINT AS avg_salary_aed,
       round(1000 * count(*) / max(market_jobs)) / 10 AS pct_of_sector_emirate
FROM (SELECT *, count(*) OVER (PARTITION BY sector, emirate) AS market_jobs FROM job_facts)
GROUP BY ALL
