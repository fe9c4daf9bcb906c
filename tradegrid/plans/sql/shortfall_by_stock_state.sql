-- uses: feeds, order_days
SELECT o.kpi_month, o.basepack,
       CASE WHEN s.stock IS NULL OR o.kpi_date - s.kpi_date > 3 THEN 'unknown'
            WHEN s.stock <= 0 THEN 'out'
            WHEN s.stock < s.norm_qty THEN 'below_norm' ELSE 'covered' END AS stock_state,
       count(*) AS cell_days, sum(coalesce(o.ord_qty, 0)) AS ord_qty, sum(shortfall) AS lost_cases
FROM order_days o ASOF LEFT JOIN (
    SELECT kpi_date, town, basepack, sum(stock) AS stock, sum(norm_qty) AS norm_qty FROM stock_lines GROUP BY ALL
) s ON s.town = o.town AND s.basepack = o.basepack AND s.kpi_date < o.kpi_date
GROUP BY ALL
