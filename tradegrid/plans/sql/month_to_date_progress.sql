-- uses: feeds
SELECT coalesce(d.town, 'unspecified') AS town, coalesce(d.basepack, 'unspecified') AS basepack, kpi_date,
       ord_qty_mtd, inv_qty_mtd, inv_qty_mtd::DOUBLE / nullif(ord_qty_mtd, 0)::DOUBLE AS fill_rate_mtd,
       inv_qty_mtd::DOUBLE / nullif(tgt_cs, 0)::DOUBLE AS achievement_mtd
FROM (
    SELECT DISTINCT kpi_month, kpi_date, town, basepack,
           sum(ord_qty) OVER so_far AS ord_qty_mtd, sum(inv_qty) OVER so_far AS inv_qty_mtd
    FROM order_lines WINDOW so_far AS (PARTITION BY kpi_month, town, basepack ORDER BY kpi_date)
) d LEFT JOIN plan_cells USING (kpi_month, town, basepack)
