-- uses: conform_feeds
SELECT source, seq, coalesce(arg_min(label, rule_id), 'Other') AS sector
FROM (SELECT *, lower(title || ' ' || coalesce(description, '')) AS text FROM conform_feeds)
LEFT JOIN (FROM match_rules WHERE rule_set = 'sector') ON contains(text, pattern)
GROUP BY source, seq
