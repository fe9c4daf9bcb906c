-- uses: merged_orders
SELECT file_id, resend_id, count(*) AS row_count, sum(ord_qty) AS ord_qty, sum(inv_qty) AS inv_qty
FROM merged_orders GROUP BY file_id, resend_id
