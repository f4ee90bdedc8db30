-- uses: conform_feeds
WITH parsed AS (
    SELECT source, seq, max(landed_at) OVER () AS clock,
    CASE WHEN regexp_full_match(
        posted_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(posted_text || CASE
        WHEN length(posted_text) = 10 THEN 'T00:00:00Z'
        WHEN regexp_matches(posted_text, '(Z|[+-]\d\d:\d\d)$') THEN ''
        ELSE 'Z'
    END AS TIMESTAMPTZ) END AS posted_at
    FROM conform_feeds
)
SELECT source, seq, posted_at,
       if(posted_at > clock, 0, (epoch_us(clock) - epoch_us(posted_at)) // 86400000000)::INTEGER
           AS days_since_posted
FROM parsed
