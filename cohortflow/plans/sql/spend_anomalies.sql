-- uses: campaign_days
SELECT campaign_id, date, spend, history_days, usual::DOUBLE AS usual_spend, spend / usual AS ratio
FROM (
    SELECT today.campaign_id, today.date, today.spend, count(*)::INT AS history_days,
           quantile_cont(earlier.spend::DECIMAL(28, 8), 0.5) AS usual
    FROM campaign_days today
    JOIN campaign_days earlier ON earlier.campaign_id = today.campaign_id AND today.date - earlier.date BETWEEN 1 AND 14
    GROUP BY ALL
)
WHERE history_days >= 5 AND usual > 0 AND spend > 3 * usual
