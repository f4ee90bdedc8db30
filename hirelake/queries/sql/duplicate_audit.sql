-- uses: line_contents
SELECT run_id, kind, group_key, count(*) AS line_count,
       count(DISTINCT coalesce(job_id, '')) AS distinct_ids,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM (
    SELECT *, unnest(['job_id', 'content']) AS kind,
           unnest([coalesce(job_id, ''), content]) AS group_key
    FROM clean_batches JOIN line_contents USING (line_no)
)
GROUP BY ALL
HAVING count(*) > 1
