-- uses: feeds
SELECT kpi_month, town, basepack,
       sum(inv_qty)::DOUBLE / nullif(sum(ord_qty), 0)::DOUBLE AS fill_rate,
       sum(inv_qty)::DOUBLE / nullif(sum(tgt_cs), 0)::DOUBLE AS achievement,
       1 - sum(proposed_qty)::DOUBLE / nullif(sum(norm_qty), 0)::DOUBLE AS mix_quality,
       max(last_day) AS stock_date, sum(stock) FILTER (kpi_date = last_day) AS closing_stock,
       sum(tgt_cr) AS tgt_cr
FROM (
    SELECT * FROM order_lines
    UNION ALL BY NAME SELECT * FROM plan_lines
    UNION ALL BY NAME
    SELECT *, max(kpi_date) OVER (PARTITION BY kpi_month, town, basepack) AS last_day FROM stock_lines
)
WHERE town IS NOT NULL AND basepack IS NOT NULL GROUP BY kpi_month, town, basepack
