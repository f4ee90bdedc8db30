-- uses: validate_and_stage
SELECT job_id, j.salary_aed_monthly AS reported_pay, s.run_id, s.salary_aed_monthly, s.salary_source
FROM jobs j JOIN validate_and_stage s USING (job_id)
WHERE j.salary_source = 'reported' AND j.salary_aed_monthly > 0
  AND (s.salary_source = 'reported' AND s.salary_aed_monthly > 0) IS NOT TRUE
