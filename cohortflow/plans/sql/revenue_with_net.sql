-- uses: stored_revenue as revenue_table
SELECT *, revenue::DECIMAL(28, 6) * 0.7 * CASE
           WHEN amount_usd <> 0.99 AND app = 'Tilvo' AND date BETWEEN DATE '2016-12-23' AND DATE '2016-12-25' THEN 0.5
           WHEN amount_usd <> 0.99 AND app = 'Gemra' AND date BETWEEN DATE '2016-12-25' AND DATE '2016-12-27' THEN 0.6
           ELSE 1.0 END AS net
FROM revenue_table
