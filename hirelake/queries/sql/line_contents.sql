SELECT line_no, md5(lower(
           trim(coalesce(title_normalized, ''), ' ') || '|' || trim(coalesce(company, ''), ' ')
           || '|' || trim(coalesce(emirate, ''), ' ')
       )) AS content
FROM clean_batches
