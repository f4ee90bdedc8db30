-- uses: tag_facts
SELECT job_id, skill, emirate, sector, seniority_band, count(*) AS count,
       round(avg(pay))::BIGINT AS avg_salary_aed
FROM tag_facts
WHERE skill <> ''
GROUP BY ALL
