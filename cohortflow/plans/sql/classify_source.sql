-- uses: event_installs
SELECT * RENAME (install_date AS day, installs AS users) FROM event_installs
