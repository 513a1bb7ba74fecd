-- uses: audit_payloads, ingest_ad_revenue
WITH counted AS (
    SELECT fetched_at::DATE AS loaded_on, min(payload_id) AS payload_id
    FROM vendor_payloads JOIN audit_payloads USING (payload_id, feed)
    WHERE feed = 'ad_revenue' AND row_count > 0 GROUP BY loaded_on, body
)
SELECT * EXCLUDE (payload_id, row_pos, entry_pos, fetched_at)
FROM (
    SELECT * FROM stored_ad_revenue
    UNION ALL BY NAME
    SELECT * FROM ingest_ad_revenue JOIN counted USING (payload_id)
    WHERE loaded_on - date BETWEEN 0 AND 7 AND ad_source <> 'Housedeal'
) r
WHERE NOT EXISTS (
    SELECT 1 FROM counted later
    WHERE later.loaded_on - r.date BETWEEN 0 AND 7 AND r.ad_source <> 'Housedeal'
      AND (r.loaded_on IS NULL OR later.loaded_on > r.loaded_on)
)
