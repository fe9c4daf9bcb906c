-- uses: feeds, order_days
WITH starts AS (
    SELECT *, lag(kpi_date) OVER (PARTITION BY town, basepack ORDER BY kpi_date)
              IS DISTINCT FROM kpi_date - 1 AS is_start
    FROM order_days WHERE low
)
SELECT town, basepack, from_date, max(kpi_date) AS to_date, count(*)::INTEGER AS streak_days,
       sum(ord_qty) - sum(inv_qty) AS lost_cases,
       max(kpi_date) = (SELECT max(kpi_date) FROM order_lines) AS still_running
FROM (
    SELECT *, max(kpi_date) FILTER (is_start) OVER (PARTITION BY town, basepack ORDER BY kpi_date) AS from_date
    FROM starts
) GROUP BY town, basepack, from_date HAVING count(*) >= 5
