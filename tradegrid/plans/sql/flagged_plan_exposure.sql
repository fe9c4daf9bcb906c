-- uses: feeds, shares, kpi_lines, periods, matrices
WITH towns AS (
    SELECT kpi_month, town, count(*) AS cell_count, count(*) FILTER (flagged) AS flagged_cells,
           coalesce(sum(tgt_cr) FILTER (flagged), 0) AS flagged_tgt_cr
    FROM (
        SELECT *, ratio BETWEEN 0.001 AND national_ratio + 1e-14 AS flagged FROM matrix_rows
        WHERE kpi = 'fill_rate' AND row_kind = 'cell' AND period_name LIKE '%MTD'
    ) LEFT JOIN plan_cells USING (kpi_month, town, basepack)
    GROUP BY kpi_month, town
)
SELECT t.*, flagged_tgt_cr::DOUBLE / nullif(n.tgt_cr, 0)::DOUBLE AS exposure
FROM towns t LEFT JOIN plan_names n ON n.kpi_month = t.kpi_month AND n.axis = 'town' AND n.axis_name = t.town
