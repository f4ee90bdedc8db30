-- uses: top_skills, hiring_velocity, remote_analysis, salary_bands, skill_salary_premium
-- uses: skill_heatmap, skill_cooccurrence, emerging_skills, company_radar, mnc_vs_local
-- uses: warehouse_health, field_coverage, run_history, jobs_detail
SELECT view_name, true AS published, row_count, column_count
FROM (
    SELECT 'vw_top_skills', count(*), 10 FROM top_skills
    UNION ALL SELECT 'vw_hiring_velocity', count(*), 7 FROM hiring_velocity
    UNION ALL SELECT 'vw_remote_analysis', count(*), 7 FROM remote_analysis
    UNION ALL SELECT 'vw_salary_bands', count(*), 11 FROM salary_bands
    UNION ALL SELECT 'vw_skill_salary_premium', count(*), 6 FROM skill_salary_premium
    UNION ALL SELECT 'vw_skill_heatmap', count(*), 7 FROM skill_heatmap
    UNION ALL SELECT 'vw_skill_cooccurrence', count(*), 4 FROM skill_cooccurrence
    UNION ALL SELECT 'vw_emerging_skills', count(*), 5 FROM emerging_skills
    UNION ALL SELECT 'vw_company_radar', count(*), 11 FROM company_radar
    UNION ALL SELECT 'vw_mnc_vs_local', count(*), 6 FROM mnc_vs_local
    UNION ALL SELECT 'vw_warehouse_health', count(*), 13 FROM warehouse_health
    UNION ALL SELECT 'vw_field_coverage', count(*), 2 FROM field_coverage
    UNION ALL SELECT 'vw_run_history', count(*), 16 FROM run_history
    UNION ALL SELECT 'vw_jobs_detail', count(*), 26 FROM jobs_detail
) sizes (view_name, row_count, column_count)
