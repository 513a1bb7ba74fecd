-- uses: cohort_values
SELECT app, install_date, platform, country, acquire_source, installs, cohort_type, 'IAP' AS rev_type,
       total_revenue, COLUMNS('^d\d+_rev$')
FROM cohort_values WHERE cohort_type = 'Acquire Source'
