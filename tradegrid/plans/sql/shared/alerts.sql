-- Each day's five most valuable planned cells per town that were low five days running that month.
alerts AS (
    SELECT kpi_date AS alert_date, town,
           row_number() OVER (PARTITION BY kpi_date, town ORDER BY tgt_cr DESC NULLS LAST, basepack)::INTEGER
               AS alert_rank,
           basepack, tgt_cr
    FROM (
        SELECT * FROM order_days WHERE low
        QUALIFY count(*) OVER (PARTITION BY kpi_month, town, basepack ORDER BY kpi_date
                               RANGE INTERVAL 4 DAYS PRECEDING) = 5
    ) JOIN plan_cells USING (kpi_month, town, basepack)
    WHERE town NOT IN (SELECT town FROM listed WHERE list_name = 'alert_exclude')
    QUALIFY alert_rank <= 5
)
