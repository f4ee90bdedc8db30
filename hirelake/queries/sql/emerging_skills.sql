-- uses: tag_facts
SELECT skill, count(*) FILTER (is_current) AS current_count,
       count(skill) FILTER (is_prior) AS prior_count,
       current_count - prior_count AS absolute_growth,
       round(1000 * absolute_growth / nullif(prior_count, 0)) / 10 AS growth_pct
FROM tag_facts
GROUP BY skill
HAVING current_count >= 5
