-- Each watched ad as a revenue row, all of which the studio keeps.
-- uses: campaign_dim
SELECT app, e.platform, coalesce(country, 'Unspecified') AS country,
       CASE WHEN channel IS NULL THEN 'Organic'
            WHEN channel IN ('House Ads', 'House Email', 'Share Link') THEN 'Cross Promo' ELSE 'Paid' END AS source,
       coalesce(d.campaign, 'Unspecified') AS campaign, birth_day AS install_date, day AS date,
       (SELECT first(cpm ORDER BY rate_id) FROM ad_rates r
        WHERE r.date = e.day AND r.platform = e.platform AND r.country IS NOT DISTINCT FROM e.country) AS revenue
FROM (SELECT DISTINCT ON (event_id) * FROM app_events WHERE event_name = 'Ad Watched') e
LEFT JOIN campaign_dim d ON d.raw_name = e.campaign AND d.platform = e.platform
    AND d.network IS NOT DISTINCT FROM channel
