-- uses: merged_orders
WITH states AS (
    SELECT state, strftime(kpi_date, '%Y-%m') AS kpi_month, coalesce(upper(s.town), 'unspecified') AS town,
           coalesce(upper(s.basepack), 'unspecified') AS basepack,
           sum(ord_qty) AS ordered, sum(inv_qty) AS invoiced,
           sum(inv_qty)::DOUBLE / nullif(sum(ord_qty), 0)::DOUBLE AS rate
    FROM (SELECT 'old' AS state, * FROM order_invoice UNION ALL BY NAME SELECT 'new' AS state, * FROM merged_orders) s
    GROUP BY ALL
)
SELECT kpi_month, town, basepack, o.ordered AS old_ord_qty, o.invoiced AS old_inv_qty,
       n.ordered AS new_ord_qty, n.invoiced AS new_inv_qty, o.rate AS old_fill_rate, n.rate AS new_fill_rate
FROM (SELECT * FROM states WHERE state = 'old') o
FULL JOIN (SELECT * FROM states WHERE state = 'new') n USING (kpi_month, town, basepack)
WHERE o.ordered IS DISTINCT FROM n.ordered OR o.invoiced IS DISTINCT FROM n.invoiced
