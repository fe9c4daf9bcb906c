-- uses: feeds, kpi_lines, trends
SELECT kpi, kpi_month, numerator, denominator,
       CASE kpi WHEN 'mix_quality' THEN 1 - month_ratio ELSE month_ratio END AS benchmark
FROM month_sums WHERE kpi <> 'stock'
