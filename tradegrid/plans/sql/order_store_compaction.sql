-- uses: feeds
SELECT received_at::DATE AS load_date, file_id, received_at, kpi_date, town, basepack, ord_qty, inv_qty, remark
FROM order_invoice
