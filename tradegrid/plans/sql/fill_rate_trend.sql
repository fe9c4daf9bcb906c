-- uses: feeds, kpi_lines, trends
SELECT kpi_date, town, basepack, ratio AS fill_rate, month_ratio AS benchmark,
       coalesce(fill_rate BETWEEN 0.001 AND benchmark + 1e-14, false) AS flagged
FROM trend_rows JOIN month_sums USING (kpi, kpi_month) WHERE kpi = 'fill_rate'
