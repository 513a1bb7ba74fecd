-- uses: country_installs, country_revenue
SELECT * FROM country_installs LEFT JOIN country_revenue USING (app, install_date, platform, source, country)
