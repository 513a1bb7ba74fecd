SELECT insight_id, fetched_at, account_id, account_name, campaign_id, adset_id, ad_id
FROM ad_insights WHERE account_id IN ('880101', '880102', '880103')
