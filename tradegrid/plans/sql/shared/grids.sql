-- Dense grids: each month to date for the ratios, and the latest day for stock.
grid_cells AS (
    SELECT * REPLACE (coalesce(town, 'unspecified') AS town, coalesce(basepack, 'unspecified') AS basepack),
           num::DOUBLE / nullif(den, 0)::DOUBLE AS ratio
    FROM period_cells
    WHERE period_name LIKE '%MTD'
       OR kpi = 'stock' AND period_name = (SELECT max(kpi_date)::VARCHAR FROM stock_lines)
),
grid_names AS (
    SELECT n.*, s.tgt_cr, coalesce(s.bc, 0) AS bc,
           row_number() OVER (PARTITION BY kpi, period_name, n.axis
                              ORDER BY coalesce(if(kpi = 'stock', s.tgt_cr, s.bc), 0) DESC,
                                       n.axis_name)::INTEGER AS order_no
    FROM (
        SELECT kpi, kpi_month, period_name, unnest(['town', 'basepack']) AS axis,
               unnest([town, basepack]) AS axis_name
        FROM grid_cells
        UNION
        SELECT kpi, kpi_month, period_name, axis, coalesce(axis_name, 'unspecified')
        FROM plan_names JOIN (SELECT DISTINCT kpi, kpi_month, period_name FROM grid_cells) USING (kpi_month)
    ) n LEFT JOIN plan_names s
      ON s.kpi_month = n.kpi_month AND s.axis = n.axis AND coalesce(s.axis_name, 'unspecified') = n.axis_name
),
grid_places AS (
    SELECT b.kpi, b.kpi_month, b.period_name, b.axis_name AS basepack, b.order_no, t.order_no AS town_no, num,
           CASE b.kpi WHEN 'stock' THEN num::DOUBLE WHEN 'mix_quality' THEN 1 - ratio ELSE ratio END AS value
    FROM grid_names b
    JOIN grid_names t ON t.kpi = b.kpi AND t.period_name = b.period_name AND t.axis = 'town'
    LEFT JOIN grid_cells c
      ON c.kpi = b.kpi AND c.period_name = b.period_name AND c.basepack = b.axis_name AND c.town = t.axis_name
    WHERE b.axis = 'basepack'
),
grids AS (
    SELECT kpi, kpi_month, period_name, basepack, order_no, sum(num) AS num,
           list(coalesce(value, if(kpi = 'stock', -1, -0.01)) ORDER BY town_no) AS town_values
    FROM grid_places GROUP BY ALL
),
grid_pages AS (
    SELECT kpi, kpi_month, basepack, order_no, (town_no - 1) // 50 + 1 AS town_page,
           list(coalesce(value, -0.01) ORDER BY town_no) AS town_values
    FROM grid_places GROUP BY ALL HAVING count(value) > 0
)
