-- uses: timed_log
SELECT s.*, count(log_id) AS row_count,
       CASE WHEN row_count = 0 THEN 'empty' WHEN row_count >= 5000 THEN 'capped' ELSE 'ok' END AS status
FROM (
    SELECT *, unnest(range(TIMESTAMP '2017-02-22', TIMESTAMP '2017-03-02', INTERVAL 12 HOUR)) AS slice_start
    FROM (SELECT *, unnest(['VidMoth', 'Adlark', 'Tapwren', 'Zestmob', 'Brightwisp']) AS ad_network
          FROM (SELECT unnest(['install', 'event']) AS record_type))
) s
LEFT JOIN timed_log l ON l.record_type = s.record_type AND l.publisher_name = s.ad_network
    AND l.happened >= s.slice_start AND l.happened < s.slice_start + INTERVAL 12 HOUR
GROUP BY 1, 2, 3
