-- The elements of both analytics feeds under the warehouse's segment columns.
-- uses: payload_elements
SELECT payload_id, row_pos, fetched_at, e.app, e.platform,
       coalesce(element ->> 'country', 'Unspecified') AS country,
       coalesce(e.channel, 'Organic') AS acquire_source,
       CASE WHEN e.channel IS NULL THEN 'Organic'
            WHEN e.channel IN ('House Ads', 'House Email', 'Share Link') THEN 'Cross Promo' ELSE 'Paid' END AS source,
       coalesce(a.canonical_name, e.campaign, 'Unspecified') AS campaign,
       coalesce(element ->> 'adset', 'Unspecified') AS adset,
       feed, element
FROM (
    SELECT * REPLACE (coalesce(CASE WHEN feed = 'revenue' THEN channel END, element ->> 'channel') AS channel),
           element ->> 'campaign' AS campaign
    FROM payload_elements WHERE feed IN ('installs', 'revenue')
) e
LEFT JOIN campaign_aliases a ON a.raw_name = e.campaign
    AND (a.platform IS NULL OR a.platform = e.platform) AND (a.network IS NULL OR a.network = e.channel)
QUALIFY row_number() OVER (
    PARTITION BY payload_id, row_pos ORDER BY a.platform IS NULL, a.network IS NULL, a.alias_id DESC) = 1
