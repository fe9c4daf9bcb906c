-- Each named cell's daily order sums, and whether the day is low.
order_days AS (
    SELECT *, coalesce(sign(ord_qty) * (10 * inv_qty - 9 * ord_qty) < 0, false) AS low,
           greatest(coalesce(ord_qty, 0) - coalesce(inv_qty, 0), 0) AS shortfall
    FROM (
        SELECT kpi_month, kpi_date, town, basepack, sum(ord_qty) AS ord_qty, sum(inv_qty) AS inv_qty
        FROM order_lines WHERE town IS NOT NULL AND basepack IS NOT NULL GROUP BY ALL
    )
)
