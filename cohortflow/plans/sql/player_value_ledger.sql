-- uses: purchases_as_revenue as revenue_table, revenue_with_net, impression_revenue, campaign_dim
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL AND day <= DATE '2017-03-01'
), players AS (
    SELECT app, user_id, e.platform, day AS install_date,
           CASE WHEN channel IS NULL THEN 'Organic'
                WHEN channel IN ('House Ads', 'House Email', 'Share Link') THEN 'Cross Promo' ELSE 'Paid' END AS source,
           coalesce(d.campaign, 'Unspecified') AS campaign
    FROM events e
    LEFT JOIN campaign_dim d
        ON d.raw_name = e.campaign AND d.platform = e.platform AND d.network IS NOT DISTINCT FROM channel
    WHERE new_device = 't' QUALIFY row_number() OVER (PARTITION BY app, user_id ORDER BY event_time, event_id) = 1
), ads AS (
    SELECT app, user_id, sum(cpm) AS earned
    FROM events e JOIN (SELECT DISTINCT date, platform, country, cpm FROM impression_revenue) r
        ON r.date = e.day AND r.platform = e.platform AND r.country IS NOT DISTINCT FROM e.country
    WHERE event_name = 'Ad Watched' GROUP BY ALL
), costs AS (
    SELECT app, platform, campaign, date AS install_date, coalesce(sum(spend), 0) / sum(installs) AS cpi
    FROM stored_spending WHERE marketing_type = 'UA' GROUP BY ALL HAVING sum(installs) > 0
)
SELECT players.*, coalesce(paid, 0)::DOUBLE AS iap_revenue, coalesce(earned, 0)::DOUBLE AS ad_revenue,
       if(source = 'Paid', cpi, 0) AS cost, if(cost > 0, (iap_revenue + ad_revenue) / cost, NULL) AS recovered
FROM players
LEFT JOIN (SELECT app, user_id, sum(net) AS paid FROM revenue_with_net GROUP BY ALL) USING (app, user_id)
LEFT JOIN ads USING (app, user_id)
LEFT JOIN costs USING (app, platform, campaign, install_date)
