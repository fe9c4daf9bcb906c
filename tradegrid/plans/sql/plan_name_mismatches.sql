-- uses: feeds
SELECT kpi_month, axis, coalesce(name, 'unspecified') AS axis_name,
       count(*) FILTER (source = 'plan') AS plan_rows,
       count(*) FILTER (source = 'order') AS order_rows,
       count(*) FILTER (source = 'stock') AS stock_rows
FROM (
    SELECT source, kpi_month, unnest(['town', 'basepack']) AS axis, unnest([town, basepack]) AS name
    FROM (
        SELECT 'plan' AS source, kpi_month, town, basepack FROM plan_lines
        UNION ALL SELECT 'order', kpi_month, town, basepack FROM order_lines
        UNION ALL SELECT 'stock', kpi_month, town, basepack FROM stock_lines
    )
) GROUP BY kpi_month, axis, name HAVING count(DISTINCT source) < 3
