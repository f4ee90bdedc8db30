-- uses: identified_postings, normalize_salary
WITH weekly AS (
    SELECT source, job_id, landed_at, arg_min(salary_aed_monthly, seq) AS pay
    FROM identified_postings JOIN normalize_salary USING (source, seq)
    GROUP BY ALL
)
SELECT source, job_id, landed_at, lag(landed_at) OVER posting AS previous_landed_at,
       lag(pay) OVER posting AS old_pay, pay AS new_pay,
       CASE WHEN old_pay = 0 THEN 'disclosed' WHEN pay = 0 THEN 'withdrawn'
            WHEN pay > old_pay THEN 'raised' ELSE 'cut' END AS change_kind
FROM weekly
WINDOW posting AS (PARTITION BY source, job_id ORDER BY landed_at)
QUALIFY old_pay <> pay
