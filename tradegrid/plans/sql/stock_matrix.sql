-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name::DATE AS kpi_date, row_kind, town, basepack, category, num AS stock, bp_bc, town_bc
FROM matrix_rows WHERE kpi = 'stock'
