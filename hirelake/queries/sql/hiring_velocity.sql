-- uses: job_facts
WITH weekly AS (
    SELECT week_start, emirate, sector, seniority_band, count(*) AS jobs_posted,
           round(avg(pay))::BIGINT AS avg_salary_aed
    FROM job_facts WHERE week_start IS NOT NULL GROUP BY ALL
)
SELECT *, round(avg(jobs_posted) OVER last_four)::BIGINT AS rolling_4w_avg
FROM weekly
WINDOW last_four AS (
    PARTITION BY emirate, sector ORDER BY week_start, seniority_band NULLS LAST ROWS 3 PRECEDING
)
