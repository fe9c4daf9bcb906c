-- uses: feeds, order_days
SELECT kpi_month, town, basepack, arg_max(so_far, kpi_date) AS inv_qty, tgt_cs,
       arg_max(so_far, kpi_date)::DOUBLE / tgt_cs::DOUBLE AS achievement,
       min(kpi_date) FILTER (so_far >= tgt_cs) AS reached_on
FROM (
    SELECT *, sum(coalesce(inv_qty, 0)) OVER (PARTITION BY kpi_month, town, basepack ORDER BY kpi_date) AS so_far
    FROM order_days
) JOIN plan_cells USING (kpi_month, town, basepack)
WHERE tgt_cs > 0 GROUP BY kpi_month, town, basepack, tgt_cs
