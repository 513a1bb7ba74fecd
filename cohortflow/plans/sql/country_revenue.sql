-- uses: cohort_entries
SELECT app, install_date, platform, source, country, date, (date - install_date)::INT AS install_age,
       sum(net)::DOUBLE AS revenue
FROM cohort_entries WHERE cohort_type = 'Country' AND date IS NOT NULL GROUP BY ALL
