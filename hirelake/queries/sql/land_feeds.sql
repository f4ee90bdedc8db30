-- uses: conform_feeds
SELECT landed_at, source, count(seq) AS records, count(seq) AS records_read,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM (SELECT DISTINCT landed_at, unnest(['jsearch', 'adzuna']) AS source FROM conform_feeds)
LEFT JOIN conform_feeds USING (landed_at, source)
GROUP BY ALL
