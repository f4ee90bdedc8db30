SELECT id, ifnull(start_time, run_at) AS run_at, db_target, jobs_total,
       ifnull(rows_inserted, jobs_inserted) AS jobs_inserted, skill_tags,
       salary_coverage::VARCHAR::DECIMAL(18, 1)::DOUBLE AS salary_coverage_pct,
       avg_completeness::VARCHAR::DECIMAL(18, 1)::DOUBLE AS avg_completeness_score,
       status, notes, run_id, start_time, end_time, rows_inserted, rows_updated, error_message
FROM load_runs
