-- uses: feeds
SELECT coalesce(o.kpi_month, p.kpi_month) AS kpi_month,
       coalesce(o.town, p.town, 'unspecified') AS town,
       coalesce(o.basepack, p.basepack, 'unspecified') AS basepack,
       CASE WHEN p.kpi_month IS NULL THEN 'orders_only'
            WHEN o.kpi_month IS NULL THEN 'plan_only' ELSE 'both' END AS side,
       inv_qty_till_date, tgt_cs
FROM (SELECT kpi_month, town, basepack, sum(inv_qty) AS inv_qty_till_date FROM order_lines GROUP BY ALL) o
FULL JOIN plan_cells p ON o.kpi_month = p.kpi_month AND o.town = p.town AND o.basepack = p.basepack
