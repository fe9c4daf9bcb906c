-- uses: feeds, shares, kpi_lines, periods, grids
SELECT basepack, period_name::DATE AS kpi_date, order_no, num AS basepack_stock, town_values
FROM grids WHERE kpi = 'stock'
