SELECT *,
       CASE lower(split_part(campaign, '_', 1)) WHEN 'tilvo' THEN 'Tilvo' WHEN 'gemra' THEN 'Gemra'
            WHEN 'fernix' THEN 'Fernix' END AS name_app,
       CASE lower(split_part(campaign, '_', 2)) WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' END
           AS name_platform,
       nullif(upper(regexp_extract(split_part(campaign, '_', 3), '^[A-Za-z]{2}$')), '') AS name_country
FROM (
    SELECT e.campaign AS raw_name, e.platform, e.channel AS network, coalesce(a.canonical_name, e.campaign) AS campaign
    FROM (SELECT DISTINCT campaign, platform, channel FROM app_events WHERE campaign IS NOT NULL) e
    LEFT JOIN campaign_aliases a ON a.raw_name = e.campaign
        AND (a.platform IS NULL OR a.platform = e.platform) AND (a.network IS NULL OR a.network = e.channel)
    QUALIFY row_number() OVER (PARTITION BY e.campaign, e.platform, e.channel
                               ORDER BY a.platform IS NULL, a.network IS NULL, a.alias_id DESC) = 1
)
