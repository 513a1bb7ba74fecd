-- uses: cohort_values
SELECT * EXCLUDE (cohort_type, as_of, acquire_source, campaign, adset)
FROM cohort_values WHERE cohort_type = 'Country' AND cohort_age >= 60
