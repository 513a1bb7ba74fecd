-- uses: filter_valid_purchases
SELECT app, platform, day, count(*) AS events,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS late_events, count(*) FILTER (delay > 7) AS missed_events,
       coalesce(sum(amount_usd), 0)::DECIMAL(18, 6) AS revenue,
       coalesce(sum(amount_usd) FILTER (delay > 7), 0)::DECIMAL(18, 6) AS missed_revenue
FROM (SELECT DISTINCT event_id, app, platform, day, received_at::DATE - day AS delay FROM app_events)
LEFT JOIN (SELECT event_id, amount_usd FROM filter_valid_purchases) USING (event_id)
GROUP BY ALL
