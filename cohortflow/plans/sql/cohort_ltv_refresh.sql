-- uses: cohort_values
SELECT app, install_date, platform, source, country, acquire_source, campaign, adset, installs, cohort_type,
       'IAP' AS rev_type, total_revenue, COLUMNS('^d\d+_rev$')
FROM cohort_values WHERE cohort_type IN ('Adset', 'Country')
