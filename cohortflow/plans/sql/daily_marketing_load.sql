-- uses: load_spending, load_installs, load_revenue, load_attribution
SELECT table_name, date, count(*) AS row_count, coalesce(sum(figure), 0)::DECIMAL(18, 6) AS total
FROM (
    SELECT 'spending' AS table_name, date, spend AS figure FROM load_spending
    UNION ALL SELECT 'installs', install_date, installs FROM load_installs
    UNION ALL SELECT 'revenue', date, revenue FROM load_revenue
    UNION ALL SELECT 'attribution', event_date, revenue_usd FROM load_attribution
)
GROUP BY ALL
