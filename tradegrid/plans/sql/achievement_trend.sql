-- uses: feeds, kpi_lines, trends
SELECT kpi_date, town, basepack, ratio AS achievement, month_ratio AS benchmark,
       coalesce(achievement BETWEEN 0.001 - 1e-14 AND benchmark + 1e-14, false) AS flagged
FROM trend_rows JOIN month_sums USING (kpi, kpi_month) WHERE kpi = 'achievement'
