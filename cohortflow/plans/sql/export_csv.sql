-- uses: spend_cpi_report
SELECT * FROM spend_cpi_report
