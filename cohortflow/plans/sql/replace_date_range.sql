-- uses: ad_revenue_turnover
SELECT * EXCLUDE (added_on, removed_on) FROM ad_revenue_turnover WHERE removed_on IS NULL
