-- uses: load_installs as installs_table, load_revenue as revenue_table, cohort_ltv_refresh
SELECT * FROM cohort_ltv_refresh
