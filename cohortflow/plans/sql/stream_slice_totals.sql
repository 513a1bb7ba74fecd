-- uses: timed_log
SELECT publisher_name AS ad_network, time_bucket(INTERVAL 12 HOUR, happened) AS slice_start,
       count(*) FILTER (record_type = 'install') AS install_rows, count(*) FILTER (record_type = 'event') AS event_rows,
       install_rows >= 5000 OR event_rows >= 5000 AS capped
FROM timed_log WHERE happened IS NOT NULL GROUP BY 1, 2
