-- uses: incoming_tags
SELECT job_id, title, title_normalized, company, emirate, sector, seniority_band, skill,
       salary_aed_monthly, salary_source, posted_at
FROM (SELECT *, 0 AS turn FROM job_skills UNION ALL BY NAME FROM incoming_tags)
QUALIFY turn = max(turn) OVER (PARTITION BY job_id)
