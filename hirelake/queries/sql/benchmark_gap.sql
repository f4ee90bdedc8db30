-- uses: job_facts
SELECT row_no, b.title_normalized, b.seniority_band, median_aed_monthly,
       count(pay) AS job_count, median(pay) AS market_median,
       if(median_aed_monthly > 0,
          100 * (median(pay) - median_aed_monthly) / median_aed_monthly, NULL) AS gap_pct,
       count(*) FILTER (pay BETWEEN p25_aed_monthly AND p75_aed_monthly) AS jobs_in_range
FROM salary_benchmarks b
LEFT JOIN (FROM job_facts WHERE is_evidence) j
  ON j.seniority_band = b.seniority_band
 AND lower(trim(j.title_normalized, $SPACES)) = lower(trim(b.title_normalized, $SPACES))
GROUP BY 1, 2, 3, 4
