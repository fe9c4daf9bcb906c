-- The order table after every re-sent file is replaced by its last delivery.
merged_orders AS (
    SELECT file_id, NULL::BIGINT AS resend_id, received_at, kpi_date, town, basepack, ord_qty, inv_qty, remark
    FROM order_invoice WHERE file_id NOT IN (SELECT file_id FROM order_resends)
    UNION ALL
    SELECT file_id, resend_id, received_at, kpi_date, town, basepack, ord_qty, inv_qty, remark
    FROM order_resends
    QUALIFY rank() OVER (PARTITION BY file_id ORDER BY received_at DESC, resend_id DESC) = 1
)
