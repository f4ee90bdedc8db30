SELECT test[1] AS field, round(avg(if(test[2], 1000, 0))) / 10 AS pct_filled
FROM (
    SELECT unnest([
        ('title', title <> ''),
        ('company', company <> ''),
        ('emirate', emirate IS NOT NULL),
        ('posted_at', posted_at IS NOT NULL),
        ('sector', sector <> 'Other'),
        ('salary_aed_monthly', salary_aed_monthly > 0),
        ('salary_reported', salary_source = 'reported'),
        ('seniority_band', seniority_band <> 'Mid-Level'),
        ('company_size_band', company_size_band <> 'Unknown'),
        ('skills_count >= 1', skills_count >= 1)
    ]) AS test
    FROM jobs
)
GROUP BY ALL
