-- uses: campaign_rename_chains
SELECT app, platform, country, acquire_source, source, coalesce(final_name, campaign) AS campaign, adset, install_date,
       sum(installs)::BIGINT AS installs, count(*) AS merged_rows
FROM stored_installs LEFT JOIN campaign_rename_chains ON raw_name = campaign GROUP BY ALL
