-- uses: ingest_ad_insights
SELECT *, NULL AS payload_id, NULL AS row_pos FROM ingest_ad_insights
