-- uses: feeds
SELECT feed, file_id, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (town IS NULL OR basepack IS NULL) AS null_name_rows,
       count(*) FILTER (town LIKE ' %' OR town LIKE '% ' OR basepack LIKE ' %' OR basepack LIKE '% ')
           AS padded_name_rows,
       count(*) FILTER (list_count(quantities) < len(quantities)) AS null_qty_rows,
       count(*) FILTER (list_min(quantities) < 0) AS negative_qty_rows,
       count(*) FILTER (undated) AS undated_rows
FROM (
    SELECT 'order_invoice' AS feed, file_id, town, basepack, [ord_qty, inv_qty] AS quantities,
           dense_rank() OVER (ORDER BY o) AS whole_row, false AS undated
    FROM order_invoice o
    UNION ALL
    SELECT 'replenishment', file_id, town, basepack, [proposed_qty, norm_qty, stock],
           dense_rank() OVER (ORDER BY r),
           report_date IS NULL OR report_date NOT IN (SELECT report_date FROM stock_lines)
    FROM replenishment r
) GROUP BY feed, file_id
