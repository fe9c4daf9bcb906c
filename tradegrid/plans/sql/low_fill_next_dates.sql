-- uses: feeds, order_days
SELECT town, basepack, kpi_date, inv_qty::DOUBLE / ord_qty::DOUBLE AS fill_rate,
       later[1] AS next_1, later[2] AS next_2, later[3] AS next_3, later[4] AS next_4,
       (later[4] - kpi_date)::INTEGER AS span_days
FROM (
    SELECT *, list(kpi_date) OVER (PARTITION BY kpi_month, town, basepack ORDER BY kpi_date
                                   ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS later
    FROM order_days
    WHERE low AND town NOT IN (SELECT town FROM listed WHERE list_name = 'alert_exclude')
)
