-- uses: revenue_with_net
WITH sizes AS (
    SELECT app, source, date_trunc('month', install_date)::DATE AS install_month, sum(installs)::BIGINT AS installs
    FROM stored_installs WHERE install_date < DATE '2017-03-01' GROUP BY ALL HAVING sum(installs) > 0
), earned AS (
    SELECT app, source, date_trunc('month', install_date)::DATE AS install_month,
           greatest(date_diff('month', install_date, date), 0) AS months_since, sum(net) AS net
    FROM revenue_with_net WHERE install_date < DATE '2017-03-01' AND date <= DATE '2017-03-01' GROUP BY ALL
)
SELECT app, source, install_month, months_since::INT AS months_since, installs, coalesce(net, 0)::DOUBLE AS net_revenue,
       sum(coalesce(net, 0)) OVER (PARTITION BY app, source, install_month ORDER BY months_since) / installs AS cum_arpu
FROM (SELECT *, unnest(range(date_diff('month', install_month, DATE '2017-03-01') + 1)) AS months_since FROM sizes)
LEFT JOIN earned USING (app, source, install_month, months_since)
