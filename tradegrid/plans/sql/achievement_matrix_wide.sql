-- uses: feeds, shares, kpi_lines, periods, grids
SELECT kpi_month, basepack, order_no, town_page, town_values FROM grid_pages WHERE kpi = 'achievement'
