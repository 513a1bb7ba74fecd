-- uses: adset_targeting_dim, ad_creative_dim
SELECT * FROM (
    SELECT ad_id, adset_id, coalesce(sum(spend), 0)::DECIMAL(18, 6) AS spend,
           coalesce(sum(installs), 0)::BIGINT AS installs
    FROM stored_spending WHERE ad_id <> 'None' GROUP BY ALL
)
LEFT JOIN adset_targeting_dim USING (adset_id)
LEFT JOIN ad_creative_dim USING (ad_id)
