-- uses: installs_in_own_window as fetched_installs, restated_installs
SELECT * FROM restated_installs
