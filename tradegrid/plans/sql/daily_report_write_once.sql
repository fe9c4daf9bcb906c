-- uses: feeds
SELECT *, inv_qty::DOUBLE / nullif(ord_qty, 0)::DOUBLE AS fill_rate
FROM (
    SELECT kpi_date, coalesce(o.town, 'unspecified') AS town, coalesce(o.basepack, 'unspecified') AS basepack,
           run_no, sum(coalesce(o.ord_qty, -0.01)) AS ord_qty, sum(coalesce(o.inv_qty, -0.01)) AS inv_qty
    FROM (
        SELECT *, if(received_at < TIMESTAMP '2024-02-15', 1, 2) AS run_no FROM order_lines
        QUALIFY run_no = min(run_no) OVER (PARTITION BY kpi_date)
    ) o GROUP BY ALL
)
