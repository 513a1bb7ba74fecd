-- uses: payload_arrays
SELECT payload_id, feed,
       CASE WHEN elements IS NULL THEN 'error' WHEN len(elements) = 0 THEN 'empty'
            WHEN len(elements) >= 49999 THEN 'truncated' ELSE 'ok' END AS status,
       len(elements) AS row_count
FROM payload_arrays
