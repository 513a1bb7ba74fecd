-- uses: cohort_fits
SELECT cohort.app, cohort.install_date, cohort.platform, cohort.source, cohort.country, cohort_age + 1 AS points,
       round(slope / installs, 6) AS slope, intercept / installs AS intercept
FROM cohort_fits WHERE cohort.cohort_type = 'Country' AND cohort_age >= 60
