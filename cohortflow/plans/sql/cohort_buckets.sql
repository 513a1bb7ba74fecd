-- uses: cohort_entries
SELECT app, platform, country, acquire_source, source, campaign, adset, install_date, installs
FROM cohort_entries WHERE cohort_type = 'Adset' AND date IS NULL
