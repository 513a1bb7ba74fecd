-- uses: revenue_with_net
SELECT * REPLACE (net::DOUBLE AS net) FROM revenue_with_net
