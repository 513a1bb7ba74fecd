-- uses: analytics_segments
SELECT * EXCLUDE (feed, element, price),
       try_cast(regexp_extract(element ->> 'birth_day', '^\d{4}-\d\d-\d\d$') AS DATE) AS install_date,
       try_cast(regexp_extract(element ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast(regexp_extract(element ->> 'occurrences', '^-?\d+$') AS BIGINT) AS occurrences,
       try_cast(regexp_extract(replace(price, ',', '.'), '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS amount_usd,
       (amount_usd * occurrences)::DECIMAL(18, 6) AS revenue
FROM (
    SELECT *, coalesce(element ->> 'a:Price_USD', element ->> 'a:AmountUSD', element ->> 'a:Amount (USD)') AS price
    FROM analytics_segments WHERE feed = 'revenue'
)
WHERE install_date IS NOT NULL AND date IS NOT NULL
