-- uses: adset_targeting_dim, ad_creative_dim
SELECT insight_id, fetched_at, date, app, platform,
       coalesce(country, nullif(upper(regexp_extract(split_part(campaign_name, '_', 3), '^[A-Za-z]{2}$')), ''))
           AS country,
       account_name, 'Socialo' AS acquire_source, campaign_name AS campaign, campaign_id, adset_id, ad_id,
       marketing_type, app_install_state,
       try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS spend,
       CASE WHEN install IS NULL THEN 0 ELSE try_cast(regexp_extract(install.value, '^-?\d+$') AS BIGINT) END
           AS installs,
       try_cast(regexp_extract(inline_link_clicks, '^-?\d+$') AS BIGINT) AS clicks,
       try_cast(regexp_extract(impressions, '^-?\d+$') AS BIGINT) AS impressions,
       try_cast(regexp_extract(unique_inline_link_clicks, '^-?\d+$') AS BIGINT) AS unique_clicks,
       try_cast(regexp_extract(reach, '^-?\d+$') AS BIGINT) AS unique_impressions,
       account_id, adset_name AS adset, ad_name AS ad, title, ad_copy, age_min, age_max, gender, user_os,
       event_type, placement
FROM (
    SELECT *, try_cast(regexp_extract(date_start, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           list_filter(unique_actions, lambda entry: entry.action_type = 'mobile_app_install')[1] AS install
    FROM ad_insights
)
LEFT JOIN adset_targeting_dim USING (adset_id)
LEFT JOIN ad_creative_dim USING (ad_id)
WHERE account_id IN ('880101', '880102', '880103') AND date IS NOT NULL
