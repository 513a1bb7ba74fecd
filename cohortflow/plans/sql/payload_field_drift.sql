-- uses: payload_arrays
WITH declared AS (
    SELECT feed, level, unnest(string_split(fields, ',')) AS field, true AS is_declared
    FROM (VALUES
        ('installs', 'row', 'day,country,channel,campaign,adset,users'),
        ('revenue', 'row', 'day,birth_day,country,campaign,adset,channel,occurrences'),
        ('revenue', 'row', 'a:Amount (USD),a:AmountUSD,a:Price_USD'),
        ('network_spend', 'row', 'day,platform,country,ad_network,campaign_name,bundle_id,remote_campaign_id'),
        ('network_spend', 'row', 'spend,downloads,impressions,clicks'),
        ('ad_revenue', 'row', 'date,providerName,appName,data'),
        ('ad_revenue', 'nested', 'countryCode,impressions,revenue,eCPM,fillRate,requests'),
        ('campaign_spend', 'row', 'campaign_id,date,data'),
        ('campaign_spend', 'nested', 'country_code,expense,conversions,impressions,clicks'),
        ('campaign_list', 'row', 'campaign_id,campaign_name,bundle_id,target_platform')
    ) lists (feed, level, fields)
), listed AS (
    SELECT feed, fetched_at::DATE AS run_date, 'row' AS level, unnest(elements) AS item FROM payload_arrays
), items AS (
    FROM (FROM listed UNION ALL
          SELECT feed, run_date, 'nested', unnest(json_extract(item, '$.data[*]')) FROM listed
          WHERE feed IN ('ad_revenue', 'campaign_spend'))
    WHERE json_type(item) = 'OBJECT'
), places AS (
    SELECT feed, run_date, level, count(*) AS objects FROM items GROUP BY ALL
), typed AS (
    SELECT feed, run_date, level, field,
           CASE json_type(contents[len(names) + 1 - list_position(list_reverse(names), field)])
               WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS field
          FROM (SELECT *, json_keys(item) AS names, json_extract(item, '$.*') AS contents FROM items))
), fields AS (
    SELECT feed, run_date, level, field, coalesce(sum(n), 0)::BIGINT AS filled,
           first(kind ORDER BY n DESC, kind) AS main_type, filled - coalesce(max(n), 0) AS off_type,
           bool_or(is_declared) AS is_declared
    FROM (SELECT *, count(kind) AS n FROM typed GROUP BY ALL
          UNION ALL BY NAME FROM places JOIN declared USING (feed, level))
    GROUP BY feed, run_date, level, field
)
SELECT feed, run_date, level, field, objects, filled, main_type, off_type,
       CASE WHEN is_declared IS NULL THEN 'undeclared' WHEN filled = 0 THEN 'absent'
            WHEN main_type <> lag(main_type IGNORE NULLS) OVER (PARTITION BY feed, level, field ORDER BY run_date)
                THEN 'retyped'
            ELSE 'ok' END AS status
FROM fields JOIN places USING (feed, run_date, level)
