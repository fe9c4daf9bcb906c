-- uses: feeds, kpi_lines, trends
SELECT * EXCLUDE (kpi) FROM trend_sheets WHERE kpi = 'achievement'
