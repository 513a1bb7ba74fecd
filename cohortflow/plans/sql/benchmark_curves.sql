-- The benchmark curve of every as-of date.
-- uses: stored_installs as installs_table, stored_revenue as revenue_table, run_date as as_of_dates
WITH pooled AS (
    SELECT * FROM (SELECT * FROM installs_table UNION ALL BY NAME SELECT * FROM revenue_table)
    JOIN as_of_dates ON as_of - install_date BETWEEN 40 AND 100
    WHERE platform = 'iOS' AND lower(country) IN ('us', 'gb', 'au', 'jp')
), by_age AS (
    SELECT as_of, date - install_date AS age, 0.7 * coalesce(sum(revenue), 0) AS revenue
    FROM pooled WHERE date BETWEEN install_date AND as_of GROUP BY ALL
), points AS (
    SELECT as_of, age, coalesce(revenue, 0) AS revenue,
           sum(coalesce(revenue, 0)) OVER (PARTITION BY as_of ORDER BY age) AS earned,
           (SELECT coalesce(sum(installs), 0)::BIGINT FROM pooled WHERE pooled.as_of = ages.as_of) AS installs,
           (SELECT least(coalesce(max(age), -1), 59) FROM by_age WHERE by_age.as_of = ages.as_of) AS last_age
    FROM (SELECT as_of, unnest(range(300)) AS age FROM as_of_dates) ages LEFT JOIN by_age USING (as_of, age)
), fits AS (
    SELECT as_of,
           (sum(w) * sum(w * u * v) - sum(w * u) * sum(w * v)) / (sum(w) * sum(w * u * u) - sum(w * u) ** 2) AS slope,
           any_value(last_value) + (sum(w * v) - slope * sum(w * u)) / sum(w) - slope * ln(last_age + 1) AS intercept
    FROM (
        SELECT *, ((age + 1) / (last_age + 1)) ** 100 AS w, ln((age + 1) / (last_age + 1)) AS u,
               arg_max(earned, age) OVER (PARTITION BY as_of) AS last_value, (earned - last_value)::DOUBLE AS v
        FROM points WHERE age <= last_age AND last_age >= 1
    )
    GROUP BY as_of, last_age
)
SELECT as_of, age::INT AS install_age, installs, revenue::DOUBLE AS revenue,
       CASE WHEN age <= last_age THEN earned WHEN age > 0 THEN slope * ln(age) + intercept END / nullif(installs, 0)
           AS arpu,
       age > last_age AS projected
FROM points LEFT JOIN fits USING (as_of)
