SELECT app, platform, gender,
       (row_number() OVER (PARTITION BY app, platform, gender
                           ORDER BY round(cpi, 12), installs DESC, title, ad_copy))::INT AS position,
       title, ad_copy, ads, spend, installs, cpi
FROM (
    SELECT app, platform, gender, title, ad_copy, count(DISTINCT ad_id) AS ads, sum(spend)::DECIMAL(18, 6) AS spend,
           sum(installs)::BIGINT AS installs, sum(spend) / sum(installs) AS cpi
    FROM stored_spending
    WHERE marketing_type = 'UA' AND app || platform || gender || title || ad_copy IS NOT NULL
    GROUP BY ALL HAVING sum(installs) >= 50 AND sum(spend) > 0
)
QUALIFY position <= 10
