-- uses: revenue_with_net, cohort_entries
SELECT r.app, r.platform,
       CASE WHEN NOT (r.install_date < DATE '2017-03-01'
                      AND (r.source = 'Paid' OR (r.source = 'Organic' AND lower(r.country) = 'us'))) THEN 'out_of_scope'
            WHEN r.date > DATE '2017-03-01' THEN 'future'
            WHEN c.installs IS NULL THEN 'no_cohort'
            WHEN c.installs <= 10 THEN 'small_cohort' ELSE 'covered' END AS status,
       count(*) AS row_count, coalesce(sum(r.net), 0)::DOUBLE AS net_revenue
FROM revenue_with_net r
LEFT JOIN (
    SELECT app, install_date, platform, source, country, coalesce(sum(installs), 0) AS installs
    FROM cohort_entries WHERE cohort_type = 'Country' AND date IS NULL GROUP BY ALL
) c ON (c.app, c.install_date, c.platform, c.source) = (r.app, r.install_date, r.platform, r.source)
   AND c.country = if(r.campaign ILIKE '%ww%' AND lower(r.country) <> 'us', 'ww', lower(r.country))
GROUP BY ALL
