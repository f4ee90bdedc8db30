-- uses: staged_in_turn
SELECT * FROM staged_in_turn
JOIN (SELECT DISTINCT line_no, unnest(skills) AS skill FROM clean_batches) USING (line_no)
WHERE trim(skill, $SPACES) <> ''
