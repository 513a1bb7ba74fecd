-- uses: all_social_spend as fetched_spend, restated_spending
SELECT * FROM restated_spending
