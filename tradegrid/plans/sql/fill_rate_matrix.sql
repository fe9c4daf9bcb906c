-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, row_kind, town, basepack, category, den AS ord_qty, num AS inv_qty, ratio AS fill_rate,
       bp_bc, town_bc, coalesce(ratio BETWEEN 0.001 AND national_ratio + 1e-14, false) AS flagged
FROM matrix_rows WHERE kpi = 'fill_rate'
