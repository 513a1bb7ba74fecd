-- uses: purchases_as_revenue as revenue_table, revenue_with_net
SELECT app, platform, install_date, count(*) AS purchases, coalesce(sum(net), 0)::DOUBLE AS total_revenue,
       coalesce(sum(net) FILTER (date <= install_date + 1), 0)::DOUBLE AS d1_rev,
       coalesce(sum(net) FILTER (date <= install_date + 7), 0)::DOUBLE AS d7_rev,
       coalesce(sum(net) FILTER (date <= install_date + 30), 0)::DOUBLE AS d30_rev
FROM revenue_with_net GROUP BY ALL
