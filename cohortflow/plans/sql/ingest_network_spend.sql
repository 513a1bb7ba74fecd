-- uses: payload_elements
WITH reported AS (
    SELECT payload_id, row_pos, fetched_at, element, element ->> 'campaign_name' AS campaign_name,
           try_cast(regexp_extract(element ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           array_to_string(list_transform(regexp_extract_all(element ->> 'ad_network', '\pL+|\PL+'),
                                          lambda run: upper(run[1]) || lower(run[2:])), '') AS acquire_source
    FROM payload_elements WHERE feed = 'network_spend'
), renamed AS (
    SELECT r.*, coalesce(a.canonical_name, r.campaign_name) AS campaign
    FROM reported r
    LEFT JOIN campaign_aliases a ON a.raw_name = r.campaign_name
        AND a.platform IS NULL AND (a.network IS NULL OR a.network = r.acquire_source)
    WHERE date IS NOT NULL AND acquire_source IS DISTINCT FROM 'Socialo'
    QUALIFY row_number() OVER (PARTITION BY payload_id, row_pos ORDER BY a.network IS NULL, a.alias_id DESC) = 1
)
SELECT payload_id, row_pos, fetched_at, date,
       CASE element ->> 'bundle_id' WHEN 'example.tilvo' THEN 'Tilvo' WHEN 'example.tilvodroid' THEN 'Tilvo'
            WHEN 'example.gemra' THEN 'Gemra' WHEN 'example.fernix' THEN 'Fernix'
            ELSE CASE lower(split_part(campaign, '_', 1)) WHEN 'tilvo' THEN 'Tilvo' WHEN 'gemra' THEN 'Gemra'
                      WHEN 'fernix' THEN 'Fernix' END END AS app,
       CASE coalesce(element ->> 'platform', lower(split_part(campaign, '_', 2)))
            WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' END AS platform,
       coalesce(element ->> 'country', nullif(upper(regexp_extract(split_part(campaign, '_', 3), '^[A-Za-z]{2}$')), ''))
           AS country,
       'Tallyrook' AS account_name, acquire_source, campaign, element ->> 'remote_campaign_id' AS campaign_id,
       'None' AS adset_id, 'None' AS ad_id, 'UA' AS marketing_type, 'not_installed' AS app_install_state,
       try_cast(regexp_extract(element ->> 'spend', '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS spend,
       try_cast(regexp_extract(element ->> 'downloads', '^-?\d+$') AS BIGINT) AS installs,
       try_cast(regexp_extract(element ->> 'clicks', '^-?\d+$') AS BIGINT) AS clicks,
       try_cast(regexp_extract(element ->> 'impressions', '^-?\d+$') AS BIGINT) AS impressions,
       clicks AS unique_clicks, impressions AS unique_impressions
FROM renamed
