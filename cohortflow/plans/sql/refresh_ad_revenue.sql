-- uses: ad_revenue_candidates
SELECT * EXCLUDE (is_fetched, replaceable) FROM ad_revenue_candidates WHERE is_fetched = replaceable
