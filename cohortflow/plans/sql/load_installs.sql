-- uses: installs_in_reload_window as fetched_installs, restated_installs
SELECT * FROM restated_installs
