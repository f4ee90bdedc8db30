-- uses: validate_and_stage
SELECT * FROM validate_and_stage JOIN (
    SELECT run_id, row_number() OVER (ORDER BY min(ingestion_timestamp), run_id) AS turn
    FROM clean_batches GROUP BY run_id
) USING (run_id)
