-- uses: feeds, kpi_lines, trends
SELECT kpi_date, town, basepack, 1 - ratio AS mix_quality, 1 - month_ratio AS benchmark,
       coalesce(mix_quality BETWEEN 0.001 AND benchmark + 1e-14, false) AS flagged
FROM trend_rows JOIN month_sums USING (kpi, kpi_month) WHERE kpi = 'mix_quality'
