-- apart: nightly_load_ltv_report, previous_night_ltv
WITH nights AS (
    SELECT cohort_type, app, install_date, platform, source, country, acquire_source, campaign, adset,
           max(COLUMNS('installs$|total_revenue$|_rev$'))
    FROM (
        FROM nightly_load_ltv_report
        UNION ALL BY NAME
        SELECT cohort_type, app, install_date, platform, source, country, acquire_source, campaign, adset,
               installs AS previous_installs, total_revenue AS previous_total_revenue, d270_rev AS previous_d270_rev
        FROM previous_night_ltv
    )
    GROUP BY ALL
)
SELECT cohort_type, app, install_date, platform, source, country, acquire_source, campaign, adset,
       CASE WHEN previous_installs IS NULL THEN 'added' WHEN installs IS NULL THEN 'dropped'
            WHEN installs <> previous_installs OR total_revenue <> previous_total_revenue THEN 'changed'
            ELSE 'same' END AS status,
       COLUMNS('installs$|total_revenue$|_rev$')
FROM nights
