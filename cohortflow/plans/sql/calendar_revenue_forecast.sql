-- Each open cohort's value at every age up to 270, as a list in which age n is at n + 1.
-- uses: cohort_fits, benchmark_curves
SELECT app, platform, source, country, month, count(*) AS cohorts,
       count(*) FILTER (list_count(p) < 271) AS unprojected,
       round(coalesce(sum(p[least(last_day(month) - install_date, 270) + 1] - p[least(month - 1 - install_date, 270) + 1])
                      FILTER (list_count(p) = 271), 0)::DECIMAL(38, 6), 3)::DOUBLE AS revenue
FROM (
    SELECT unnest(cohort), list_transform(range(271), lambda n: CASE
               WHEN n <= cohort_age THEN curve[-1]::DOUBLE
               WHEN cohort_age >= 60 THEN slope * ln(n) + intercept
               WHEN g[cohort_age] = 0 THEN curve[-2] * g[n + 1] / nullif(g[cohort_age + 1], 0)
               ELSE curve[-1] * g[n + 1] / g[cohort_age] END) AS p,
           unnest([make_date(2017, number, 1) FOR number IN range(3, 12)]) AS month
    FROM cohort_fits
    JOIN (SELECT as_of, list(arpu ORDER BY install_age) AS g FROM benchmark_curves GROUP BY as_of)
        ON as_of = cohort.as_of
    WHERE cohort.cohort_type = 'Country' AND cohort_age < 270
)
GROUP BY ALL
