-- uses: timed_log
SELECT DISTINCT mat_id, i.happened AS installed_at, e.happened AS purchased_at,
       date_diff('second', i.happened, e.happened) AS seconds_to_purchase
FROM timed_log i JOIN timed_log e USING (mat_id)
WHERE i.record_type = 'install' AND e.record_type = 'event' AND seconds_to_purchase BETWEEN 0 AND 604800
