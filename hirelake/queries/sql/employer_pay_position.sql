-- uses: job_facts
WITH ratios AS (
    SELECT company_key, pay / median(pay) OVER market AS ratio
    FROM job_facts
    WHERE is_evidence AND title_normalized || emirate || seniority_band IS NOT NULL
    WINDOW market AS (PARTITION BY title_normalized, emirate, seniority_band)
    QUALIFY count(*) OVER market > 1
)
SELECT company_key, count(*) AS job_count, median(ratio) AS median_ratio,
       count(*) FILTER (ratio > 1) AS jobs_above, count(*) FILTER (ratio < 1) AS jobs_below
FROM ratios
WHERE company_key IS NOT NULL
GROUP BY ALL
HAVING job_count >= 3
