-- uses: payload_elements, ingest_network_spend
SELECT payload_id, row_pos, fetched_at, element ->> 'bundle_id' AS bundle_id, campaign, s.app, s.platform, country
FROM ingest_network_spend s JOIN payload_elements USING (payload_id, row_pos, fetched_at)
