-- uses: campaign_rename_chains
SELECT table_name, app, platform, country, acquire_source, source, campaign, adset, install_date, date, amount_usd,
       occurrences, revenue, campaign_id, adset_id, ad_id, spend, installs, merged_rows
FROM (
    SELECT 'revenue' AS table_name, app, platform, country, acquire_source, source,
           coalesce(final_name, campaign) AS campaign, adset, install_date, date, amount_usd,
           sum(occurrences)::BIGINT AS occurrences, sum(revenue) AS revenue, count(*) AS merged_rows
    FROM stored_revenue LEFT JOIN campaign_rename_chains ON raw_name = campaign GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'spending' AS table_name, s.* REPLACE (coalesce(final_name, campaign) AS campaign), 1 AS merged_rows
    FROM stored_spending s LEFT JOIN campaign_rename_chains ON raw_name = campaign
)
