-- uses: feeds, kpi_lines, periods
SELECT period_name, coalesce(l.town, 'unspecified') AS town, sum(num) AS proposed_qty, sum(den) AS norm_qty,
       1 - sum(num)::DOUBLE / nullif(sum(den), 0)::DOUBLE AS mix_quality
FROM period_lines l WHERE kpi = 'mix_quality' GROUP BY period_name, l.town
