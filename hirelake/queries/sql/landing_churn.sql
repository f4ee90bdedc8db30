-- uses: identified_postings
WITH weeks AS (
    SELECT DISTINCT landed_at, dense_rank() OVER (ORDER BY landed_at) AS week FROM conform_feeds
),
listings AS (
    SELECT source, list(week) AS seen
    FROM identified_postings JOIN weeks USING (landed_at)
    GROUP BY source, job_id
)
SELECT landed_at, source,
       count(*) FILTER (week IN seen) AS listed,
       count(*) FILTER (week = list_min(seen)) AS new_postings,
       count(*) FILTER (week IN seen AND week - 1 IN seen) AS continued,
       count(*) FILTER (week IN seen AND week - 1 NOT IN seen AND week > list_min(seen))
           AS returned,
       count(*) FILTER (week NOT IN seen AND week - 1 IN seen) AS gone
FROM (SELECT *, unnest(['jsearch', 'adzuna']) AS source FROM weeks)
LEFT JOIN listings USING (source)
GROUP BY ALL
