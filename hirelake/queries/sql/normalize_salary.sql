-- uses: conform_feeds
WITH texts AS (SELECT DISTINCT unnest([salary_min, salary_max]) AS text FROM conform_feeds),
numbers AS (
    SELECT text, try_cast(trim(text, $SPACES) AS DOUBLE) AS number
    FROM texts
    WHERE regexp_full_match(trim(text, $SPACES), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(number)
),
converted AS (
    SELECT source, seq, coalesce(lows.number, 0) AS low, coalesce(highs.number, 0) AS high,
           if(high > 0, (low + high) / 2, low) / nullif(rate, 0) AS dirhams,
           if(dirhams > 50000, dirhams / 12, dirhams) AS monthly
    FROM conform_feeds
    LEFT JOIN numbers lows ON lows.text = salary_min
    LEFT JOIN numbers highs ON highs.text = salary_max
    LEFT JOIN exchange_rates ON currency = salary_currency
)
SELECT source, seq,
       if(monthly BETWEEN 1000 AND 250000, round_even(monthly, 0), 0) AS salary_aed_monthly,
       if(monthly BETWEEN 1000 AND 250000, 'reported', 'missing') AS salary_source
FROM converted
