-- uses: ingest_attribution_log
SELECT * EXCLUDE (fetched_at)
FROM ingest_attribution_log
WHERE fetched_at::DATE - event_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY mat_id, event_date, event_time, record_type ORDER BY fetched_at, log_id) = 1
