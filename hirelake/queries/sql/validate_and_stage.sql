WITH kept AS (
    SELECT * EXCLUDE (skills) FROM clean_batches
    WHERE trim(job_id, $SPACES) <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, job_id)
),
numbers AS (
    SELECT text, try_cast(trim(text, $SPACES) AS DOUBLE) AS number
    FROM (
        SELECT DISTINCT unnest([salary_aed_monthly, skills_count, completeness_score]) AS text
        FROM kept
    )
    WHERE regexp_full_match(trim(text, $SPACES), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(number)
),
typed AS (
    SELECT kept.* REPLACE (
        coalesce(pay.number, 0) AS salary_aed_monthly,
        coalesce(try_cast(trunc(skills.number) AS INTEGER), 0) AS skills_count,
        coalesce(try_cast(trunc(score.number) AS INTEGER), 0) AS completeness_score,
        remote IS TRUE AS remote,
        is_mnc IS TRUE AS is_mnc,
        salary_imputed_flag IS TRUE AS salary_imputed_flag,
        CASE WHEN regexp_full_match(
            posted_at,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN try_cast(posted_at || CASE
            WHEN length(posted_at) = 10 THEN 'T00:00:00Z'
            WHEN regexp_matches(posted_at, '(Z|[+-]\d\d:\d\d)$') THEN ''
            ELSE 'Z'
        END AS TIMESTAMPTZ) END AS posted_at
    ), pay.number > 0 AND pay.number NOT BETWEEN 2000 AND 200000 AS outlier
    FROM kept
    LEFT JOIN numbers pay ON pay.text = salary_aed_monthly
    LEFT JOIN numbers skills ON skills.text = skills_count
    LEFT JOIN numbers score ON score.text = completeness_score
)
SELECT * EXCLUDE (outlier), if(outlier, 'warning', 'valid') AS dq_status,
       if(outlier, 'salary_outlier', NULL) AS dq_notes
FROM typed
