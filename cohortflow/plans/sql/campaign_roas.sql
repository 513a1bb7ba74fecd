-- uses: cohort_ltv_adset
SELECT *, CASE WHEN installs > 0 THEN spend / installs END AS cpi,
       CASE WHEN spend > 0 THEN total_revenue / spend END AS roas_to_date,
       CASE WHEN spend > 0 THEN d90_rev / spend END AS roas_d90,
       CASE WHEN spend > 0 THEN d270_rev / spend END AS roas_d270
FROM (
    SELECT app, platform, lower(acquire_source) AS network, campaign, coalesce(sum(spend), 0)::DECIMAL(18, 6) AS spend,
           coalesce(sum(installs), 0)::BIGINT AS installs, coalesce(sum(total_revenue), 0) AS total_revenue,
           coalesce(sum(d90_rev), 0) AS d90_rev, coalesce(sum(d270_rev), 0) AS d270_rev
    FROM (
        SELECT * FROM cohort_ltv_adset
        UNION ALL BY NAME
        SELECT app, platform, acquire_source, campaign, spend FROM stored_spending
        WHERE marketing_type = 'UA' AND date BETWEEN DATE '2016-10-01' AND DATE '2017-02-28'
    )
    GROUP BY ALL
)
