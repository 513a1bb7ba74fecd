-- Stored and freshly fetched ad revenue rows, marked where the refresh may replace them.
-- uses: ingest_ad_revenue
SELECT * EXCLUDE (payload_id, row_pos, entry_pos, fetched_at), fetched_at IS NOT NULL AS is_fetched,
       coalesce(date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01' AND ad_source <> 'Housedeal', false) AS replaceable
FROM (
    SELECT * FROM stored_ad_revenue
    UNION ALL BY NAME SELECT * FROM ingest_ad_revenue WHERE fetched_at::DATE = DATE '2017-03-01'
)
