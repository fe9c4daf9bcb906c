-- uses: feeds
SELECT file_id, kpi_date, town, basepack, proposed_qty, norm_qty, stock, kpi_date IS NULL AS quarantined,
       CASE WHEN kpi_date IS NULL THEN report_date END AS bad_date
FROM all_stock_lines
