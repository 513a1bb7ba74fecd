-- uses: cohort_curves
SELECT cohort.app, cohort.install_date, cohort.platform, cohort.source, cohort.country, age AS install_age, installs,
       earned::DOUBLE AS cum_revenue, earned / installs AS arpu
FROM cohort_curves WHERE cohort.cohort_type = 'Country'
