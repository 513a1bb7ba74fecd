-- uses: benchmark_curves
SELECT * EXCLUDE (as_of) FROM benchmark_curves
