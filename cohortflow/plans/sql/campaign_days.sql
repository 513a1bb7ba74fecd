SELECT campaign_id, date, coalesce(sum(spend), 0)::DECIMAL(18, 6) AS spend,
       coalesce(sum(installs), 0)::BIGINT AS installs
FROM stored_spending WHERE campaign_id IS NOT NULL GROUP BY ALL
