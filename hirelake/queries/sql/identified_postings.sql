-- uses: conform_feeds
SELECT * FROM conform_feeds WHERE trim(if(source = 'adzuna', job_id[8:], job_id), $SPACES) <> ''
