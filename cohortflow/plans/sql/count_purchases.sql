-- uses: judged_purchases
SELECT *, (amount_usd * occurrences)::DECIMAL(18, 6) AS revenue
FROM (
    SELECT app, platform, day, birth_day, country, channel, campaign,
           CASE WHEN channel IN ('Socialo', 'Pictaro', 'Socialo-External') THEN adset END AS adset,
           amount_usd, count(*) AS occurrences
    FROM judged_purchases WHERE outcome = 'valid' GROUP BY ALL
)
