-- uses: filter_valid_purchases
SELECT *, row_number() OVER ranking AS position,
       sum(revenue) OVER ranking / sum(revenue) OVER (PARTITION BY app) AS cum_share
FROM (
    SELECT app, user_id, count(*) AS purchases, sum(amount_usd)::DECIMAL(18, 6) AS revenue, min(day) AS first_day
    FROM filter_valid_purchases WHERE user_id IS NOT NULL AND amount_usd > 0 GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY app ORDER BY revenue DESC, user_id)
