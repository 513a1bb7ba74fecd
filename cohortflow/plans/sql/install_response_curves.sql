SELECT app, campaign_id, count(*) AS days, avg(spend)::DOUBLE AS mean_spend,
       round(regr_slope(ln(installs), ln(spend)), 6) AS elasticity,
       round(regr_intercept(ln(installs), ln(spend)), 6) AS intercept
FROM (
    SELECT app, campaign_id, date, sum(spend) AS spend, sum(installs) AS installs
    FROM stored_spending WHERE marketing_type = 'UA' AND app IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL HAVING sum(spend) > 0 AND sum(installs) > 0
)
GROUP BY ALL HAVING count(*) >= 7 AND count(DISTINCT spend) >= 2
