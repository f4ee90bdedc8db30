-- uses: job_facts
WITH memberships AS (
    SELECT *, unnest([1, 2, 3, 4]) AS peer_level, unnest([
        [title_normalized, emirate, seniority_band], [sector, emirate, seniority_band],
        [sector, seniority_band], [sector]
    ]) AS peer_group
    FROM job_facts
),
peers AS (
    SELECT peer_level, peer_group, count(*) AS jobs,
           round_even(quantile_cont(pay, 0.25), 0)::BIGINT AS p25_aed,
           round_even(quantile_cont(pay, 0.5), 0)::BIGINT AS median_aed,
           round_even(quantile_cont(pay, 0.75), 0)::BIGINT AS p75_aed
    FROM memberships WHERE is_evidence GROUP BY ALL HAVING jobs > 1
)
SELECT title_normalized, sector, emirate, seniority_band, peers.peer_level,
       coalesce(jobs, 0) AS sample_size, p25_aed, median_aed, p75_aed
FROM memberships LEFT JOIN peers USING (peer_level, peer_group)
WHERE title_normalized || sector || emirate || seniority_band IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY title_normalized, sector, emirate, seniority_band ORDER BY peers.peer_level
) = 1
