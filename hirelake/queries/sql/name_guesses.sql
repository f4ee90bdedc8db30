-- uses: conform_feeds
SELECT company_key,
       count(*) FILTER (rule_set = 'multinational') > 0 AS is_mnc,
       coalesce(arg_min(label, rule_id) FILTER (rule_set = 'company_size'),
                if(is_mnc, '1000+', 'Unknown')) AS company_size_band,
       coalesce(arg_min(label, rule_id) FILTER (rule_set = 'headquarters'), 'Unknown')
           AS company_hq_country
FROM (SELECT company_key FROM registry_responses UNION SELECT lower(company) FROM conform_feeds)
LEFT JOIN match_rules ON contains(company_key, pattern)
GROUP BY company_key
