SELECT v.*, r.cpm, (r.cpm * v.impressions)::DECIMAL(18, 6) AS revenue
FROM (
    SELECT app, birth_day AS install_date, day AS date, platform, country, count(DISTINCT event_id) AS impressions
    FROM app_events WHERE event_name = 'Ad Watched' GROUP BY ALL
) v
LEFT JOIN (
    SELECT * FROM ad_rates QUALIFY row_number() OVER (PARTITION BY date, platform, country ORDER BY rate_id) = 1
) r ON r.date = v.date AND r.platform = v.platform AND r.country IS NOT DISTINCT FROM v.country
