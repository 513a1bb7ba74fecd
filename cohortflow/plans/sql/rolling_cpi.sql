-- uses: campaign_days
SELECT *, (sum(spend) OVER week)::DECIMAL(18, 6) AS spend_7d, (sum(installs) OVER week)::BIGINT AS installs_7d,
       spend_7d / nullif(installs_7d, 0) AS cpi_7d,
       (sum(spend) OVER (PARTITION BY campaign_id ORDER BY date))::DECIMAL(18, 6) AS spend_to_date
FROM campaign_days
WINDOW week AS (PARTITION BY campaign_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
