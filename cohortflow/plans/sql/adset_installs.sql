-- uses: cohort_entries
SELECT app, install_date, platform, source, country, acquire_source, campaign, adset, sum(installs)::BIGINT AS installs
FROM cohort_entries WHERE cohort_type = 'Adset' GROUP BY ALL HAVING sum(installs) >= 5
