-- uses: staged_in_turn
WITH sightings AS (
    SELECT *, 0 AS turn FROM jobs
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, dq_status, dq_notes),
           ingestion_timestamp AS fetched_at, ingestion_timestamp AS last_seen_at
    FROM staged_in_turn
),
oldest AS (FROM sightings QUALIFY turn = min(turn) OVER (PARTITION BY job_id)),
newest AS (FROM sightings QUALIFY turn = max(turn) OVER (PARTITION BY job_id))
SELECT oldest.* EXCLUDE (turn) REPLACE (
           newest.salary_aed_monthly AS salary_aed_monthly,
           newest.salary_source AS salary_source,
           newest.salary_imputed_flag AS salary_imputed_flag,
           newest.confidence_score AS confidence_score,
           newest.completeness_score AS completeness_score,
           newest.skills_count AS skills_count,
           newest.days_since_posted AS days_since_posted,
           newest.company_size_band AS company_size_band,
           newest.is_mnc AS is_mnc,
           newest.company_hq_country AS company_hq_country,
           newest.company_industry AS company_industry,
           newest.glassdoor_rating AS glassdoor_rating,
           newest.enrichment_source AS enrichment_source,
           newest.run_id AS run_id,
           newest.ingestion_timestamp AS ingestion_timestamp,
           newest.last_seen_at AS last_seen_at
       ),
       CASE WHEN oldest.turn > 0 THEN 'inserted' WHEN newest.turn > 0 THEN 'updated'
            ELSE 'untouched' END AS outcome
FROM oldest JOIN newest USING (job_id)
