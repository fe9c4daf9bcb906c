-- Each planned name's target value, share and first category.
plan_names AS (
    SELECT *, coalesce(tgt_cr::DOUBLE / nullif(sum(tgt_cr) OVER (PARTITION BY kpi_month, axis), 0)::DOUBLE, 0) AS bc
    FROM (
        SELECT kpi_month, 'town' AS axis, town AS axis_name, coalesce(sum(tgt_cr), 0) AS tgt_cr,
               NULL::VARCHAR AS category
        FROM plan_lines GROUP BY kpi_month, town
        UNION ALL
        SELECT kpi_month, 'basepack', basepack, coalesce(sum(tgt_cr), 0),
               min(category) FILTER (basepack IS NOT NULL)
        FROM plan_lines GROUP BY kpi_month, basepack
    )
)
