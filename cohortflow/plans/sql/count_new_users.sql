SELECT app, platform, day, country, channel, campaign, adset, count(DISTINCT user_id) AS users
FROM app_events WHERE new_device = 't' AND user_id IS NOT NULL GROUP BY ALL
