-- uses: dated_postings
WITH pauses AS (
    SELECT lower(company) AS company_key, job_id, posted_at,
           posted_at > lag(posted_at) OVER employer + INTERVAL 168 HOURS AS follows_pause
    FROM dated_postings
    WHERE company <> ''
    WINDOW employer AS (PARTITION BY lower(company) ORDER BY posted_at)
)
SELECT company_key, min(posted_at) AS burst_start, max(posted_at) AS burst_end,
       count(DISTINCT job_id) AS postings
FROM (
    SELECT *,
           sum(if(follows_pause, 1, 0)) OVER (PARTITION BY company_key ORDER BY posted_at) AS burst
    FROM pauses
)
GROUP BY company_key, burst
