SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY week, app_name), 0) AS revenue_share
FROM (
    SELECT date_trunc('week', date)::DATE AS week, app_name, ad_source, sum(total_revenue)::DECIMAL(18, 6) AS revenue,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           1000 * sum(total_revenue) / nullif(sum(impressions), 0) AS ecpm,
           100 * sum(impressions) FILTER (requests > 0)
               / sum(requests) FILTER (requests > 0 AND impressions IS NOT NULL) AS fill_rate
    FROM stored_ad_revenue GROUP BY 1, 2, 3
)
