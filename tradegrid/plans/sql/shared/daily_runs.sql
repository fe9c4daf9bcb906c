-- Three daily runs, the lines that each one sees, and the last run in which each month gained or lost some.
runs AS (
    FROM (VALUES (1, TIMESTAMP '2024-03-01 09:00'), (2, TIMESTAMP '2024-03-02 09:00'), (3, TIMESTAMP 'infinity'))
        AS cutoffs (run_no, cutoff)
),
run_orders AS (
    SELECT run_no AS seen_by, deliveries.*
    FROM runs JOIN (FROM main.order_resends UNION ALL BY NAME FROM main.order_invoice) AS deliveries
      ON received_at < cutoff
    QUALIFY 1 = rank() OVER (
        PARTITION BY run_no, file_id
        ORDER BY CASE WHEN resend_id IS NOT NULL THEN received_at END DESC NULLS LAST, resend_id DESC
    )
),
run_stock AS (SELECT run_no AS seen_by, lines.* FROM runs JOIN main.replenishment AS lines ON received_at < cutoff),
run_files AS (
    SELECT 'orders' AS feed, seen_by, strftime(kpi_date, '%Y-%m') AS kpi_month, file_id, resend_id, received_at
    FROM run_orders
    UNION
    SELECT 'stock', seen_by, strftime(try_strptime(report_date, '%d %b %Y'), '%Y-%m'), file_id, NULL, received_at
    FROM run_stock WHERE regexp_full_match(report_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
),
last_changes AS (
    SELECT feed, kpi_month, max(CASE WHEN last_seen < 3 THEN last_seen + 1 ELSE first_seen END) AS last_change
    FROM (
        SELECT * EXCLUDE seen_by, min(seen_by) AS first_seen, max(seen_by) AS last_seen FROM run_files GROUP BY ALL
    ) GROUP BY ALL
)
