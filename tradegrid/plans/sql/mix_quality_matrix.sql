-- uses: feeds, shares, kpi_lines, periods, matrices
SELECT period_name, row_kind, town, basepack, category, num AS proposed_qty, den AS norm_qty,
       1 - ratio AS mix_quality, bp_bc, town_bc,
       coalesce(1 - ratio BETWEEN 0.001 AND 1 - national_ratio + 1e-14, false) AS flagged
FROM matrix_rows WHERE kpi = 'mix_quality'
