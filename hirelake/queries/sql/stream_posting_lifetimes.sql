-- uses: identified_postings
SELECT source, job_id, min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at,
       count(DISTINCT landed_at) AS landings, count(*) AS sightings,
       first(title ORDER BY landed_at, seq) AS first_title,
       last(title ORDER BY landed_at, seq) AS last_title
FROM identified_postings
GROUP BY ALL
