-- uses: feeds
WITH runs AS (
    SELECT kpi_date, min(received_at)::DATE + (hour(min(received_at)) >= 9)::INTEGER + TIME '09:00' AS published_at
    FROM order_lines GROUP BY kpi_date
), timed AS (
    SELECT kpi_date, coalesce(town, 'unspecified') AS town, published_at, received_at >= published_at AS late,
           coalesce(ord_qty, -0.01) AS ordered, coalesce(inv_qty, -0.01) AS invoiced
    FROM order_lines JOIN runs USING (kpi_date)
)
SELECT kpi_date, town, published_at, count(*) FILTER (late) AS late_rows,
       (sum(invoiced) FILTER (NOT late))::DOUBLE / nullif(sum(ordered) FILTER (NOT late), 0)::DOUBLE
           AS published_rate,
       sum(invoiced)::DOUBLE / nullif(sum(ordered), 0)::DOUBLE AS final_rate
FROM timed GROUP BY kpi_date, town, published_at HAVING bool_or(late)
