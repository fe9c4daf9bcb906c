-- uses: feeds, shares, kpi_lines, periods, grids
WITH town_figures AS (
    SELECT kpi_month, axis_name, bc,
           coalesce((sum(tgt_cr) OVER (PARTITION BY kpi_month ORDER BY bc DESC))::DOUBLE
                    / nullif(sum(tgt_cr) OVER (PARTITION BY kpi_month), 0)::DOUBLE, 0) AS bc_cum,
           (SELECT sum(num)::DOUBLE / nullif(sum(den), 0)::DOUBLE FROM grid_cells c
            WHERE c.kpi = n.kpi AND c.kpi_month = n.kpi_month AND c.town = n.axis_name) AS fill_rate
    FROM grid_names n WHERE kpi = 'fill_rate' AND axis = 'town'
)
SELECT kpi_month, metric, list(axis_name ORDER BY bc DESC, axis_name) AS towns,
       list(figure ORDER BY bc DESC, axis_name) AS town_values
FROM (
    SELECT *, unnest(['town_bc', 'town_bc_cum', 'town_fill_rate']) AS metric,
           unnest([bc, bc_cum, fill_rate]) AS figure
    FROM town_figures
) GROUP BY kpi_month, metric
