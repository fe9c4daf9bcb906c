-- uses: feeds, shares
SELECT o.kpi_month,
       if(grouping(n.category) = 1, 'overall', coalesce(n.category, 'unspecified')) AS category,
       if(grouping(o.town) = 1, 'overall', coalesce(o.town, 'unspecified')) AS town,
       sum(o.ord_qty) AS ord_qty, sum(o.inv_qty) AS inv_qty,
       sum(o.inv_qty)::DOUBLE / nullif(sum(o.ord_qty), 0)::DOUBLE AS fill_rate
FROM order_lines o
LEFT JOIN plan_names n ON n.kpi_month = o.kpi_month AND n.axis = 'basepack' AND n.axis_name = o.basepack
GROUP BY o.kpi_month, CUBE (n.category, o.town)
