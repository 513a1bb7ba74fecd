-- Each cohort's curve as a list, and its weighted least-squares line through every daily point.
-- uses: cohort_curves
SELECT cohort, installs, cohort_age, list(earned ORDER BY age) AS curve,
       (sum(w) * sum(w * u * v) - sum(w * u) * sum(w * v)) / (sum(w) * sum(w * u * u) - sum(w * u) ** 2) AS slope,
       any_value(last_value) + (sum(w * v) - slope * sum(w * u)) / sum(w) - slope * ln(cohort_age + 1) AS intercept
FROM (
    SELECT *, ((age + 1) / (cohort_age + 1)) ** 100 AS w, ln((age + 1) / (cohort_age + 1)) AS u,
           arg_max(earned, age) OVER (PARTITION BY cohort) AS last_value, (earned - last_value)::DOUBLE AS v
    FROM cohort_curves
)
GROUP BY cohort, installs, cohort_age
