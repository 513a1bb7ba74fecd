-- uses: payload_elements
WITH listed AS (
    SELECT element ->> 'campaign_id' AS campaign_id, element ->> 'campaign_name' AS campaign_name,
           element ->> 'bundle_id' AS bundle_id, element ->> '$.target_platform[0]' AS store
    FROM payload_elements WHERE feed = 'campaign_list'
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, payload_id DESC, row_pos DESC) = 1
), named AS (
    SELECT *, coalesce((SELECT arg_max(canonical_name, alias_id) FROM campaign_aliases
                        WHERE raw_name = campaign_name AND platform IS NULL AND network IS NULL), campaign_name)
                  AS campaign
    FROM listed
), reported AS (
    SELECT payload_id, row_pos, element ->> 'campaign_id' AS campaign_id, element -> '$.data[0]' AS entry,
           try_cast(regexp_extract(element ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date
    FROM payload_elements WHERE feed = 'campaign_spend' AND json_array_length(element, '$.data') > 0
)
SELECT payload_id, row_pos, 'Tilvo' AS app, 'UA' AS marketing_type, date,
       CASE store WHEN 'google_play' THEN 'Android' WHEN 'apple_itunes' THEN 'iOS' END AS platform,
       upper(entry ->> 'country_code') AS country, 'VidMoth' AS acquire_source, campaign,
       'None' AS adset, 'None' AS age, 'None' AS gender, 'None' AS ad,
       'None' AS creative_type, 'None' AS creative_name, 'None' AS ad_copy,
       (try_cast(regexp_extract(entry ->> 'expense', '^-?\d+(\.\d+)?$') AS DECIMAL(24, 6)) * 0.01)::DECIMAL(18, 6)
           AS spend,
       try_cast(regexp_extract(entry ->> 'clicks', '^-?\d+$') AS BIGINT) AS clicks,
       try_cast(regexp_extract(entry ->> 'impressions', '^-?\d+$') AS BIGINT) AS impressions,
       NULL::BIGINT AS unique_clicks, NULL::BIGINT AS unique_impressions,
       try_cast(regexp_extract(entry ->> 'conversions', '^-?\d+$') AS BIGINT) AS installs,
       'VidMoth' AS account_name, 'None' AS account_id, campaign_id, 'None' AS adset_id, 'None' AS ad_id
FROM reported JOIN named USING (campaign_id)
WHERE date IS NOT NULL
  AND (bundle_id IN ('example.tilvo', 'example.tilvodroid') OR lower(split_part(campaign, '_', 1)) = 'tilvo')
