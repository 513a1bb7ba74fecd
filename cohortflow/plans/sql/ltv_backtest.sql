-- uses: backtest_dates as as_of_dates, cohort_values
WITH points AS (
    SELECT as_of, app, install_date, platform, source, country, cohort_age,
           unnest([1, 2, 3, 7, 14, 30, 45, 90, 180, 270]) AS horizon,
           unnest(list_value(*COLUMNS('^d\d+_rev$')))::DECIMAL(28, 3) AS value
    FROM cohort_values WHERE cohort_type = 'Country'
)
SELECT app, if(earlier.cohort_age < 60, 'young', 'mature') AS model, horizon, count(*) AS cohorts,
       sum(earlier.value)::DOUBLE AS projected, sum(later.value)::DOUBLE AS actual,
       sum(abs(earlier.value - later.value))::DOUBLE AS abs_error, abs_error / nullif(actual, 0) AS wape
FROM points earlier JOIN points later USING (app, install_date, platform, source, country, horizon)
WHERE earlier.as_of < later.as_of AND horizon > earlier.cohort_age AND earlier.value IS NOT NULL
  AND horizon <= later.cohort_age
GROUP BY 1, 2, 3
