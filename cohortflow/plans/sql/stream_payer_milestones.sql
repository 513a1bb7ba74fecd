-- uses: filter_valid_purchases
SELECT app, user_id, milestone, event_id, event_time AS reached_at, total
FROM (
    SELECT *, unnest([10, 50, 100]) AS milestone,
           (sum(amount_usd) OVER (PARTITION BY app, user_id ORDER BY event_time, event_id))::DECIMAL(18, 6) AS total
    FROM filter_valid_purchases WHERE user_id IS NOT NULL AND amount_usd > 0
)
WHERE total >= milestone
QUALIFY row_number() OVER (PARTITION BY app, user_id, milestone ORDER BY total) = 1
