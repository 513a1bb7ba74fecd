-- uses: ingest_attribution_log
SELECT log_id, record_type, install_date, install_time, revenue_usd, purchase_validation_status
FROM ingest_attribution_log
