SELECT (date - install_date)::INT AS install_age, (0.7 * coalesce(sum(revenue), 0))::DOUBLE AS revenue
FROM stored_revenue
WHERE platform = 'iOS' AND lower(country) IN ('us', 'gb', 'au', 'jp')
  AND DATE '2017-03-01' - install_date BETWEEN 40 AND 100 AND date BETWEEN install_date AND DATE '2017-03-01'
GROUP BY 1
