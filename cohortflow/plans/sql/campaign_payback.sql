-- uses: cohort_entries
WITH cost AS (
    SELECT app, platform, campaign, date AS install_date, sum(spend)::DECIMAL(18, 6) AS spend
    FROM stored_spending
    WHERE marketing_type = 'UA' AND date BETWEEN DATE '2016-10-01' AND DATE '2017-02-28'
      AND app || platform || campaign IS NOT NULL
    GROUP BY ALL HAVING sum(spend) > 0
), earned AS (
    SELECT app, platform, campaign, install_date, greatest(date - install_date, 0)::INT AS age, net,
           sum(net) OVER (PARTITION BY app, platform, campaign, install_date ORDER BY age) AS so_far
    FROM cohort_entries WHERE cohort_type = 'Adset' AND date <= as_of
)
SELECT app, platform, campaign, install_date, spend, coalesce(sum(net), 0)::DOUBLE AS net_revenue,
       min(age) FILTER (so_far >= spend) AS payback_age, coalesce(sum(net), 0) / spend AS recovered
FROM cost LEFT JOIN earned USING (app, platform, campaign, install_date)
GROUP BY 1, 2, 3, 4, 5
