-- uses: feeds
SELECT *, coalesce(stock < norm_qty, false) AS below_norm
FROM (
    SELECT town, basepack, kpi_date AS stock_date, sum(stock) AS stock, sum(norm_qty) AS norm_qty
    FROM stock_lines WHERE town IS NOT NULL AND basepack IS NOT NULL GROUP BY ALL
)
QUALIFY stock_date = max(stock_date) OVER (PARTITION BY town, basepack)
