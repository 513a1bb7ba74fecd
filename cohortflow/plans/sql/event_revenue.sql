-- uses: event_counts
SELECT * EXCLUDE (installs) FROM event_counts WHERE installs IS NULL
