-- uses: tag_facts
SELECT skill, count(*) AS demand_count,
       list_unique(list(emirate))::BIGINT AS emirate_spread,
       list_unique(list(sector))::BIGINT AS sector_spread,
       list_unique(list(seniority_band))::BIGINT AS seniority_spread,
       round(avg(pay))::BIGINT AS avg_salary_aed,
       count(*) FILTER (is_current) AS demand_last_30d,
       count(*) FILTER (is_prior) AS demand_prior_30d,
       ['Falling', 'Stable', 'Rising'][2 + sign(demand_last_30d - demand_prior_30d)]
           AS trend_direction,
       first(emirate ORDER BY in_emirate DESC, emirate) AS emirate
FROM (SELECT *, count(emirate) OVER (PARTITION BY skill, emirate) AS in_emirate FROM tag_facts)
WHERE skill <> ''
GROUP BY skill
ORDER BY demand_count DESC, skill
LIMIT 50
