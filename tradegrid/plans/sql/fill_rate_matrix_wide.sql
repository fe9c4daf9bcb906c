-- uses: feeds, shares, kpi_lines, periods, grids
SELECT kpi_month, basepack, order_no, town_values FROM grids WHERE kpi = 'fill_rate'
