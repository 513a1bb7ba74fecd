SELECT *,
       install_date < DATE '2017-03-01' AND (source = 'Paid' OR (source = 'Organic' AND lower(country) = 'us'))
           AS in_country_scope,
       install_date BETWEEN DATE '2016-10-01' AND DATE '2017-02-28' AND source = 'Paid' AS in_adset_scope
FROM stored_installs
