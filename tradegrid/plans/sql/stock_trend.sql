-- uses: feeds, kpi_lines, trends
SELECT kpi_date, town, basepack, num AS stock FROM trend_rows WHERE kpi = 'stock'
