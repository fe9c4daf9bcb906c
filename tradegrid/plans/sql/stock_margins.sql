-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name::DATE AS kpi_date, axis, axis_name, order_no, bc, bc_cum, num AS stock
FROM margin_rows WHERE kpi = 'stock'
