-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, axis_name AS town, order_no, bc AS town_bc, bc_cum AS town_bc_cum, ratio AS fill_rate,
       coalesce(ratio BETWEEN 0.001 AND national_ratio + 1e-14, false) AS flagged
FROM margin_rows WHERE kpi = 'fill_rate' AND axis = 'town'
