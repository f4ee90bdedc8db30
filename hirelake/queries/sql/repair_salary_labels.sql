WITH labelled AS (
    SELECT job_id, salary_source AS old_source, (salary_aed_monthly > 0) IS TRUE AS paid FROM jobs
)
SELECT job_id, old_source, if(paid, 'imputed_unknown', 'missing') AS salary_source,
       true AS salary_imputed_flag, if(paid, 40, 0)::DOUBLE AS confidence_score
FROM labelled
WHERE paid = (old_source IS NOT DISTINCT FROM 'missing')
  AND (SELECT count(*) FILTER (old_source = 'missing') <> count(*) FILTER (NOT paid) FROM labelled)
