-- uses: cohort_entries
SELECT app, install_date, platform, source, country, acquire_source, campaign, adset, date,
       (date - install_date)::INT AS install_age, sum(net)::DOUBLE AS revenue
FROM cohort_entries WHERE cohort_type = 'Adset' AND date IS NOT NULL GROUP BY ALL
