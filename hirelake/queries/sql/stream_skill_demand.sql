-- uses: dated_postings, extract_skills
WITH mentions AS (
    SELECT job_id, week_start, unnest(skills) AS skill
    FROM dated_postings JOIN extract_skills USING (source, seq)
)
SELECT window_start, window_start + to_hours(4 * 168) AS window_end, skill,
       count(DISTINCT job_id) AS demand_count
FROM (SELECT *, week_start - to_hours(168 * unnest([0, 1, 2, 3])) AS window_start FROM mentions)
GROUP BY ALL
