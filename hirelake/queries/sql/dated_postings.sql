-- uses: identified_postings, posting_age
SELECT *,
       date_trunc('week', posted_at AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC' AS week_start
FROM identified_postings JOIN posting_age USING (source, seq)
WHERE posted_at IS NOT NULL
