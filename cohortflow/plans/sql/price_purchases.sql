-- uses: union_revenue_channels, ingest_revenue
SELECT payload_id, row_pos, fetched_at, price, r.occurrences, amount_usd, revenue
FROM union_revenue_channels JOIN ingest_revenue r USING (payload_id, row_pos, fetched_at)
