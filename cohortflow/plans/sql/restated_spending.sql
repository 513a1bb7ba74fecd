-- The stored spending merged with the rows of fetched_spend.
SELECT date, app, platform, country, account_name, acquire_source, campaign, campaign_id, adset_id, ad_id,
       marketing_type, app_install_state, unnest(if(arrives, latest, measures)),
       account_id, adset, ad, title, ad_copy, age_min, age_max, gender, user_os, event_type, placement
FROM (
    SELECT *, struct_pack(spend, installs, clicks, impressions, unique_clicks, unique_impressions) AS measures,
           count(fetched_at) OVER same_key > 0 AS arrives, row_number() OVER same_key AS place,
           last_value(measures) OVER same_key AS latest
    FROM (SELECT * FROM stored_spending UNION ALL BY NAME SELECT * FROM fetched_spend)
    WINDOW same_key AS (
        PARTITION BY date, app, platform, acquire_source, campaign_id, adset_id, ad_id, country
        ORDER BY fetched_at NULLS FIRST, insight_id, payload_id, row_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
WHERE fetched_at IS NULL OR place = 1
