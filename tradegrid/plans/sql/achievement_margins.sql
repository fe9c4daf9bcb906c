-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, axis, axis_name, bc, bc_cum, num AS inv_qty, den AS tgt_cs, ratio AS achievement,
       coalesce(ratio BETWEEN 0.001 - 1e-14 AND national_ratio + 1e-14, false) AS flagged
FROM margin_rows WHERE kpi = 'achievement'
