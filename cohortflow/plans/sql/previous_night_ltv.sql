-- uses: eve_of_run_date as as_of_dates, cohort_ltv_refresh
SELECT * FROM cohort_ltv_refresh
