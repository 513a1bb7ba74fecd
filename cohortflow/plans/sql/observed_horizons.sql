-- uses: cohort_fits
SELECT cohort.app, cohort.install_date, cohort.platform, cohort.source, cohort.country, cohort.acquire_source,
       cohort.campaign, cohort.adset, installs, cohort_age, c[-1] AS total_revenue,
       c[2] AS d1_rev, c[3] AS d2_rev, c[4] AS d3_rev, c[8] AS d7_rev, c[15] AS d14_rev,
       c[31] AS d30_rev, c[46] AS d45_rev, c[91] AS d90_rev, c[181] AS d180_rev, c[271] AS d270_rev
FROM (SELECT *, curve::DOUBLE[] AS c FROM cohort_fits WHERE cohort.cohort_type = 'Adset')
