-- New players and purchases counted from events, under the warehouse's segment columns.
-- uses: count_new_users, count_purchases, campaign_dim
SELECT app, c.platform, coalesce(country, 'Unspecified') AS country, coalesce(channel, 'Organic') AS acquire_source,
       CASE WHEN channel IS NULL THEN 'Organic'
            WHEN channel IN ('House Ads', 'House Email', 'Share Link') THEN 'Cross Promo' ELSE 'Paid' END AS source,
       coalesce(d.campaign, 'Unspecified') AS campaign, coalesce(adset, 'Unspecified') AS adset,
       coalesce(birth_day, day) AS install_date, users AS installs, day AS date, amount_usd, revenue
FROM (SELECT * FROM count_new_users UNION ALL BY NAME SELECT * FROM count_purchases) c
LEFT JOIN campaign_dim d ON d.raw_name = c.campaign AND d.platform = c.platform
    AND d.network IS NOT DISTINCT FROM channel
