SELECT skill_a, skill_b, count(*) AS cooccurrence_count, count(DISTINCT emirate) AS emirate_spread
FROM (SELECT job_id, skill AS skill_a, emirate FROM job_skills)
JOIN (SELECT job_id, skill AS skill_b FROM job_skills) USING (job_id)
WHERE skill_a < skill_b
GROUP BY ALL
HAVING cooccurrence_count > 4
ORDER BY cooccurrence_count DESC, skill_a, skill_b
LIMIT 200
