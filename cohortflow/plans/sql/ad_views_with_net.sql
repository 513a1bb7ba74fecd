-- uses: ad_views_as_revenue as revenue_table
SELECT *, revenue AS net FROM revenue_table
