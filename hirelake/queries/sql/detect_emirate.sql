-- uses: conform_feeds
WITH evidence AS (
    SELECT source, seq, label, rule_id, if(rule_set = 'emirate', 1, 2) AS attempt
    FROM conform_feeds JOIN match_rules ON contains(lower(city), pattern)
    WHERE rule_set IN ('emirate', 'free_zone')
    UNION ALL
    SELECT source, seq, label, rule_id, if(rule_set = 'emirate', 3, 4)
    FROM conform_feeds JOIN match_rules ON contains(lower(description), pattern)
    WHERE rule_set IN ('emirate', 'free_zone')
    UNION ALL
    SELECT source, seq, 'Dubai', 0, 5 FROM conform_feeds
)
SELECT source, seq, first(label ORDER BY attempt, rule_id) AS emirate,
       ['city_field', 'freezone', 'description', 'description_freezone', 'fallback_default']
           [min(attempt)] AS emirate_source
FROM evidence
GROUP BY source, seq
