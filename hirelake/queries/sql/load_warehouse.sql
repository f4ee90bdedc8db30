-- uses: quality_summary, incoming_tags
WITH merged AS (
    SELECT run_id,
           turn = min(turn) OVER (PARTITION BY job_id) AND job_id NOT IN (SELECT job_id FROM jobs)
               AS is_new
    FROM staged_in_turn
)
SELECT run_id, 'success' AS status,
       (SELECT count(*) FROM clean_batches WHERE run_id = run.run_id) AS jobs_total,
       rows_valid, rows_warning, error_issues, warning_issues,
       (SELECT count(*) FROM merged WHERE run_id = run.run_id AND is_new) AS rows_inserted,
       (SELECT count(*) FROM merged WHERE run_id = run.run_id AND NOT is_new) AS rows_updated,
       (SELECT count(*) FROM incoming_tags WHERE run_id = run.run_id) AS skill_tags
FROM quality_summary run
