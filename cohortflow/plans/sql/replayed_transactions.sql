-- uses: filter_valid_purchases
SELECT app, transaction_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_id) FILTER (use = 1) AS first_event_id,
       coalesce(sum(amount_usd) FILTER (use > 1), 0)::DECIMAL(18, 6) AS excess_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY app, transaction_id ORDER BY event_time, event_id) AS use
    FROM filter_valid_purchases WHERE transaction_id IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 2
