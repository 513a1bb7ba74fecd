-- Each payload with its row array as a list of JSON values, or null if it has none.
SELECT payload_id, feed, fetched_at, app, platform, channel,
       CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS elements
FROM (
    SELECT *, CASE WHEN feed IN ('installs', 'revenue') THEN document -> '$.results'
                   WHEN feed = 'ad_revenue' THEN document
                   ELSE document -> '$.data' END AS found
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM vendor_payloads)
)
