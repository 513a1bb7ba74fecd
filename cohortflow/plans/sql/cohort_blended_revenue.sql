-- uses: daily_cohort_horizons, filter_valid_purchases, impression_revenue
SELECT *, (iap_revenue + ad_revenue) / players AS blended_arpu
FROM (
    SELECT *,
           (SELECT 0.7 * coalesce(sum(amount_usd), 0) FROM filter_valid_purchases p
            WHERE p.app = c.app AND p.platform = c.platform AND p.birth_day = c.install_date
              AND p.day <= c.install_date + c.horizon)::DOUBLE AS iap_revenue,
           (SELECT coalesce(sum(revenue), 0) FROM impression_revenue i
            WHERE i.app = c.app AND i.platform = c.platform AND i.install_date = c.install_date
              AND i.date <= c.install_date + c.horizon)::DOUBLE AS ad_revenue
    FROM daily_cohort_horizons c
)
