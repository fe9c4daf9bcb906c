-- uses: feeds, shares
SELECT kpi_month AS plan_month, axis, axis_name, tgt_cr, bc,
       coalesce((sum(tgt_cr) OVER (edge ORDER BY bc DESC))::DOUBLE
                / nullif(sum(tgt_cr) OVER edge, 0)::DOUBLE, 0) AS bc_cum,
       row_number() OVER (edge ORDER BY bc DESC, axis_name)::INTEGER AS order_no
FROM (SELECT * REPLACE (coalesce(axis_name, 'unspecified') AS axis_name) FROM plan_names)
WINDOW edge AS (PARTITION BY kpi_month, axis)
