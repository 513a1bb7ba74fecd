-- uses: load_installs
SELECT * FROM load_installs EXCEPT ALL SELECT * FROM stored_installs
