-- uses: cohort_entries
SELECT app, install_date, platform, source, country, sum(installs)::BIGINT AS installs
FROM cohort_entries WHERE cohort_type = 'Country' GROUP BY ALL HAVING sum(installs) > 10
