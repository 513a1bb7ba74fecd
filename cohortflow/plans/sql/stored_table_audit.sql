SELECT 'installs' AS table_name, 'no_installs' AS check_name, count(*) AS row_count,
       count(*) FILTER (installs IS NULL OR installs < 1) AS violations
FROM stored_installs
UNION ALL
SELECT 'revenue', unnest(['before_install', 'future_date', 'no_price', 'wrong_product', 'repeated_key']), count(*),
       unnest([count(*) FILTER (date < install_date),
               count(*) FILTER (date > DATE '2017-03-01'),
               count(*) FILTER (amount_usd IS NULL),
               count(*) FILTER (revenue IS DISTINCT FROM amount_usd * occurrences),
               count(*) - count(DISTINCT (app, platform, install_date, country, acquire_source, campaign, adset,
                                          date, amount_usd))])
FROM stored_revenue
UNION ALL
SELECT 'spending', unnest(['bad_spend', 'no_segment', 'repeated_key']), count(*),
       unnest([count(*) FILTER (spend IS NULL OR spend < 0),
               count(*) FILTER (app IS NULL OR platform IS NULL),
               count(*) - count(DISTINCT (date, app, platform, acquire_source, campaign_id, adset_id, ad_id, country))])
FROM stored_spending
