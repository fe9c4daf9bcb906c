-- Matrix rows with their padding, and the margins that they add up to.
matrix_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(town, 'unspecified') AS town, coalesce(basepack, 'unspecified') AS basepack,
                      coalesce(category, 'unspecified') AS category),
           num::DOUBLE / nullif(den, 0)::DOUBLE AS ratio,
           (sum(num) OVER report)::DOUBLE / nullif(sum(den) OVER report, 0)::DOUBLE AS national_ratio
    FROM (
        SELECT c.*, 'cell' AS row_kind, b.category, coalesce(b.bc, 0) AS bp_bc, coalesce(t.bc, 0) AS town_bc
        FROM period_cells c
        LEFT JOIN plan_names b ON b.kpi_month = c.kpi_month AND b.axis = 'basepack' AND b.axis_name = c.basepack
        LEFT JOIN plan_names t ON t.kpi_month = c.kpi_month AND t.axis = 'town' AND t.axis_name = c.town
        UNION ALL BY NAME
        SELECT p.*, 'basepack_pad' AS row_kind, axis_name AS basepack, category, bc AS bp_bc, 0 AS town_bc
        FROM periods p JOIN plan_names n USING (kpi_month)
        ANTI JOIN period_cells c ON c.kpi = p.kpi AND c.period_name = p.period_name AND c.basepack = n.axis_name
        WHERE axis = 'basepack'
        UNION ALL BY NAME
        SELECT p.*, 'town_pad' AS row_kind, axis_name AS town, 0 AS bp_bc, bc AS town_bc
        FROM periods p JOIN plan_names n USING (kpi_month)
        ANTI JOIN period_cells c ON c.kpi = p.kpi AND c.period_name = p.period_name AND c.town = n.axis_name
        WHERE axis = 'town'
    )
    WINDOW report AS (PARTITION BY kpi, period_name)
),
margin_sums AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, period_name, national_ratio, axis, axis_name, min(category) AS category,
           sum(num) AS num, sum(den) AS den
    FROM (
        SELECT *, unnest(['town', 'basepack']) AS axis, unnest([town, basepack]) AS axis_name FROM matrix_rows
    ) GROUP BY ALL
),
margin_rows AS NOT MATERIALIZED (
    SELECT *, num::DOUBLE / nullif(den, 0)::DOUBLE AS ratio,
           coalesce((sum(tgt_cr) OVER (edge ORDER BY bc DESC))::DOUBLE
                    / nullif(sum(tgt_cr) OVER edge, 0)::DOUBLE, 0) AS bc_cum,
           row_number() OVER (edge ORDER BY bc DESC, axis_name)::INTEGER AS order_no
    FROM (
        SELECT m.*, n.tgt_cr, coalesce(n.bc, 0) AS bc
        FROM margin_sums m LEFT JOIN plan_names n
          ON n.kpi_month = m.kpi_month AND n.axis = m.axis AND coalesce(n.axis_name, 'unspecified') = m.axis_name
    )
    WINDOW edge AS (PARTITION BY kpi, period_name, axis)
)
