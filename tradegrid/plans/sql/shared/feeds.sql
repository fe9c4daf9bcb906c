-- The feeds, the plan and the town lists, dated and with upper-cased names.
order_lines AS (
    SELECT file_id, received_at, kpi_date, strftime(kpi_date, '%Y-%m') AS kpi_month,
           upper(town) AS town, upper(basepack) AS basepack, ord_qty, inv_qty
    FROM order_invoice
),
all_stock_lines AS (
    SELECT file_id, received_at, report_date,
           CASE WHEN regexp_full_match(report_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
                 AND report_date NOT LIKE '%0000'
                THEN try_strptime(report_date, '%d %b %Y')::DATE END AS kpi_date,
           upper(town) AS town, upper(basepack) AS basepack, proposed_qty, norm_qty, stock
    FROM replenishment
),
stock_lines AS (
    SELECT *, strftime(kpi_date, '%Y-%m') AS kpi_month FROM all_stock_lines WHERE kpi_date IS NOT NULL
),
plan_lines AS (
    SELECT plan_month AS kpi_month, upper(category) AS category, upper(town) AS town,
           upper(basepack) AS basepack, tgt_cs, tgt_cr
    FROM targets
),
plan_cells AS (
    SELECT kpi_month, town, basepack, sum(tgt_cs) AS tgt_cs, sum(tgt_cr) AS tgt_cr
    FROM plan_lines GROUP BY ALL
),
listed AS (SELECT list_name, upper(town) AS town FROM town_lists)
