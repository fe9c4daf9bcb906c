-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, axis, axis_name, bc, bc_cum, 1 - ratio AS mix_quality,
       coalesce(1 - ratio BETWEEN 0.001 AND 1 - national_ratio + 1e-14, false) AS flagged
FROM margin_rows WHERE kpi = 'mix_quality'
