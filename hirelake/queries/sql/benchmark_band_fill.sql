WITH bands AS (
    SELECT seniority_band AS band, median(median_aed_monthly) AS band_median
    FROM salary_benchmarks GROUP BY ALL
),
looked_up AS (
    SELECT job_id,
           CASE WHEN row_no IS NOT NULL THEN 'exact'
                WHEN band IS NOT NULL AND j.title_normalized IS NOT NULL THEN 'band'
                ELSE 'none' END AS match_kind,
           CASE match_kind WHEN 'exact' THEN median_aed_monthly WHEN 'band' THEN band_median END
               AS figure
    FROM jobs j
    LEFT JOIN bands ON band = j.seniority_band
    LEFT JOIN salary_benchmarks b
      ON lower(trim(b.title_normalized, $SPACES)) = lower(trim(j.title_normalized, $SPACES))
     AND j.seniority_band IS NOT NULL AND (band IS NULL OR band = b.seniority_band)
    WHERE (salary_source = 'reported' AND salary_aed_monthly > 0) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY row_no) = 1
)
SELECT job_id, match_kind, if(figure > 0, round_even(figure, 0), 0) AS salary_aed_monthly,
       if(figure > 0, 'imputed_benchmark', 'missing') AS salary_source
FROM looked_up
