-- uses: event_installs as installs_table, event_revenue as revenue_table, cohort_ltv_country
SELECT * FROM cohort_ltv_country
