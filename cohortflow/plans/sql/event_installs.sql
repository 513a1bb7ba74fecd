-- uses: event_counts
SELECT * EXCLUDE (date, amount_usd, revenue) FROM event_counts WHERE installs IS NOT NULL
