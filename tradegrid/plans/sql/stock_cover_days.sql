-- uses: feeds, order_days
SELECT *, CASE WHEN week_ord_qty > 0 THEN (7 * stock)::DOUBLE / week_ord_qty::DOUBLE END AS cover_days
FROM (
    SELECT s.town, s.basepack, s.kpi_date, s.stock, coalesce(sum(o.ord_qty), 0) AS week_ord_qty
    FROM (
        SELECT town, basepack, kpi_date, sum(stock) AS stock FROM stock_lines
        WHERE town IS NOT NULL AND basepack IS NOT NULL GROUP BY ALL
    ) s LEFT JOIN order_days o
      ON o.town = s.town AND o.basepack = s.basepack AND o.kpi_date BETWEEN s.kpi_date - 6 AND s.kpi_date
    GROUP BY ALL
)
