-- Each genuine purchase as a row of the revenue table.
-- uses: filter_valid_purchases
SELECT app, user_id, platform, birth_day AS install_date, day AS date, amount_usd, amount_usd AS revenue
FROM filter_valid_purchases
