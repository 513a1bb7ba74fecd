-- uses: event_installs as installs_table, ad_views_with_net as revenue_with_net, cohort_ltv_refresh
SELECT * REPLACE ('Ads' AS rev_type) FROM cohort_ltv_refresh WHERE cohort_type = 'Country'
