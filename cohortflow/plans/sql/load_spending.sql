-- uses: spend_in_reload_window as fetched_spend, restated_spending
SELECT * FROM restated_spending
