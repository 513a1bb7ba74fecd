-- uses: payload_elements, ingest_revenue
SELECT payload_id, row_pos, e.fetched_at, e.app, e.platform, element ->> 'country' AS country,
       coalesce(channel, element ->> 'channel') AS channel, element ->> 'campaign' AS campaign,
       element ->> 'adset' AS adset, install_date, date, occurrences,
       coalesce(element ->> 'a:Price_USD', element ->> 'a:AmountUSD', element ->> 'a:Amount (USD)') AS price
FROM payload_elements e JOIN ingest_revenue USING (payload_id, row_pos)
