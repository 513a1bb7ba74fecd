-- uses: ingest_ad_insights
SELECT date, app, platform, count(*) AS figures, coalesce(sum(spend), 0)::DECIMAL(18, 6) AS spend,
       coalesce(sum(installs), 0)::BIGINT AS installs, coalesce(sum(spend), 0) / nullif(sum(installs), 0) AS cpi
FROM (
    SELECT * FROM ingest_ad_insights
    QUALIFY row_number() OVER (
        PARTITION BY date, campaign_id, adset_id, ad_id, country ORDER BY fetched_at DESC, insight_id DESC) = 1
)
GROUP BY 1, 2, 3
