-- The lines of all KPIs, as the numerator and denominator that each one sums.
kpi_lines AS NOT MATERIALIZED (
    SELECT 'fill_rate' AS kpi, kpi_month, kpi_date, received_at, town, basepack,
           inv_qty AS num, ord_qty AS den, -0.01 AS blank
    FROM order_lines
    UNION ALL
    SELECT 'achievement', kpi_month, kpi_date, received_at, town, basepack, inv_qty, NULL, 0 FROM order_lines
    UNION ALL
    SELECT 'mix_quality', kpi_month, kpi_date, received_at, town, basepack, proposed_qty, norm_qty, -0.01
    FROM stock_lines
    UNION ALL
    SELECT 'stock', kpi_month, kpi_date, received_at, town, basepack, stock, NULL, NULL FROM stock_lines
)
