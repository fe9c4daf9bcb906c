-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, row_kind, town, basepack, category, num AS inv_qty, den AS tgt_cs, ratio AS achievement,
       bp_bc, town_bc, coalesce(ratio BETWEEN 0.001 - 1e-14 AND national_ratio + 1e-14, false) AS flagged
FROM matrix_rows WHERE kpi = 'achievement'
