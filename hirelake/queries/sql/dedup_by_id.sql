-- uses: conform_feeds
SELECT job_id, source, seq, title, company, count(*) OVER (PARTITION BY job_id) AS copies
FROM conform_feeds
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY source DESC, seq) = 1
