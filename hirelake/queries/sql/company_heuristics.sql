-- uses: name_guesses
SELECT * FROM name_guesses
WHERE company_key IN (SELECT lower(company) FROM conform_feeds WHERE company <> '')
