-- uses: ingest_ad_insights, ingest_network_spend
SELECT * EXCLUDE (insight_id) FROM ingest_ad_insights
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, row_pos) FROM ingest_network_spend
