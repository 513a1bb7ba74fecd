-- Lifetime value of every grain on every as-of date. Lists count from 1, so age k is at k + 1.
-- uses: cohort_fits, benchmark_curves
SELECT unnest(cohort), installs, cohort_age, curve[-1]::DOUBLE AS total_revenue,
       v[1] AS d1_rev, v[2] AS d2_rev, v[3] AS d3_rev, v[4] AS d7_rev, v[5] AS d14_rev,
       v[6] AS d30_rev, v[7] AS d45_rev, v[8] AS d90_rev, v[9] AS d180_rev, v[10] AS d270_rev
FROM (
    SELECT *, list_transform([1, 2, 3, 7, 14, 30, 45, 90, 180, 270], lambda n: round(CASE
        WHEN n <= cohort_age THEN round(curve[n + 1], 6)
        WHEN cohort_age >= 60 THEN (slope * ln(n) + intercept)::DECIMAL(38, 6)
        WHEN g[cohort_age] = 0 THEN (curve[-2] * g[n + 1] / nullif(g[cohort_age + 1], 0))::DECIMAL(38, 6)
        ELSE (curve[-1] * g[n + 1] / g[cohort_age])::DECIMAL(38, 6) END, 3)::DOUBLE) AS v
    FROM cohort_fits
    JOIN (SELECT as_of, list(arpu ORDER BY install_age) AS g FROM benchmark_curves GROUP BY as_of)
        ON as_of = cohort.as_of
)
