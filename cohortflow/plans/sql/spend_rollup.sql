SELECT *, spend / nullif(installs, 0) AS cpi, clicks / nullif(impressions, 0) AS ctr,
       1000 * (spend / nullif(impressions, 0)) AS cpm
FROM (
    SELECT date_trunc('month', date)::DATE AS month, level,
           CASE WHEN level >= 1 THEN app END AS app, CASE WHEN level >= 2 THEN platform END AS platform,
           CASE WHEN level >= 3 THEN acquire_source END AS acquire_source,
           CASE WHEN level >= 4 THEN campaign END AS campaign,
           coalesce(sum(spend), 0)::DECIMAL(18, 6) AS spend, coalesce(sum(installs), 0)::BIGINT AS installs,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM stored_spending) GROUP BY 1, 2, 3, 4, 5, 6
)
