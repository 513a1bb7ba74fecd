-- uses: ingest_ad_insights, ingest_network_spend
WITH reported AS (
    SELECT struct_pack(date, app, platform, acquire_source, campaign_id, adset_id, ad_id, country) AS figure,
           fetched_at, struct_pack(spend, installs, clicks, impressions, unique_clicks, unique_impressions) AS measures
    FROM (FROM ingest_ad_insights UNION ALL BY NAME FROM ingest_network_spend)
    QUALIFY row_number() OVER (PARTITION BY figure, fetched_at
                               ORDER BY insight_id DESC, payload_id DESC, row_pos DESC) = 1
), changes AS (
    FROM reported QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY figure ORDER BY fetched_at)
)
SELECT figure.*, (row_number() OVER in_time)::INT AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to, measures.*
FROM changes WINDOW in_time AS (PARTITION BY figure ORDER BY fetched_at)
