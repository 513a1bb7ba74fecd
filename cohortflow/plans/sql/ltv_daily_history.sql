-- uses: reload_dates as as_of_dates, cohort_values
SELECT as_of, app, install_date, platform, source, country, installs, if(cohort_age < 60, 'young', 'mature') AS model,
       total_revenue, d30_rev, d90_rev, d270_rev,
       lag(d270_rev) OVER (PARTITION BY app, install_date, platform, source, country ORDER BY as_of)
           AS previous_d270_rev
FROM cohort_values WHERE cohort_type = 'Country'
