SELECT app, platform, day,
       CASE WHEN channel IS NULL THEN 'Organic'
            WHEN channel IN ('House Ads', 'House Email', 'Share Link') THEN 'Cross Promo' ELSE 'Paid' END AS source,
       count(DISTINCT user_id) AS users
FROM app_events WHERE new_device = 't' AND user_id IS NOT NULL GROUP BY ALL
