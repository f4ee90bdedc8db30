-- uses: conform_feeds
SELECT source, seq, list_sort(list_distinct(list(label))) AS skills,
       count(DISTINCT label)::INTEGER AS skills_count
FROM (SELECT *, lower(description) AS text FROM conform_feeds)
LEFT JOIN (FROM match_rules WHERE rule_set = 'skill') ON contains(text, pattern)
GROUP BY source, seq
