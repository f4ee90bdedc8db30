-- uses: name_guesses
WITH answers AS (
    SELECT company_key, results.companies[1].company AS hit
    FROM registry_responses
    QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY response_id) = 1
)
SELECT company_key,
       hit.registered_address.country IS DISTINCT FROM 'AE' AS is_mnc,
       coalesce(nullif(hit.registered_address.country, 'Unknown'), guess.company_hq_country)
           AS company_hq_country,
       coalesce(hit.industry_codes[1].description, 'Unknown') AS company_industry,
       company_size_band
FROM answers JOIN name_guesses guess USING (company_key)
WHERE hit IS NOT NULL
