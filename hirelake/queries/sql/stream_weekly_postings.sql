-- uses: dated_postings, detect_emirate, classify_sector
SELECT week_start, emirate, sector, count(*) AS jobs_posted, count(*) FILTER (late) AS late_jobs
FROM (
    SELECT week_start, emirate, sector, job_id,
           bool_and(landed_at > posted_at + INTERVAL 720 HOURS) AS late
    FROM dated_postings
    JOIN detect_emirate USING (source, seq)
    JOIN classify_sector USING (source, seq)
    GROUP BY ALL
)
GROUP BY ALL
