-- uses: cohort_ltv_refresh
SELECT * FROM cohort_ltv_refresh WHERE cohort_type = 'Adset'
