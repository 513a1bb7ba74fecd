-- uses: benchmark_curve
SELECT install_age, installs, revenue FROM benchmark_curve WHERE NOT projected
