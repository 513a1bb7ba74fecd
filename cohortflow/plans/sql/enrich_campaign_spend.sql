-- uses: ingest_campaign_spend
SELECT payload_id, row_pos, date, spend, campaign_id, campaign, app, platform FROM ingest_campaign_spend
