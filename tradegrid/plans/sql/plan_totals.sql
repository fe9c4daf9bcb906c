-- uses: feeds
SELECT kpi_month AS plan_month,
       if(grouping(p.town) = 1, 'overall', coalesce(p.town, 'unspecified')) AS town,
       if(grouping(p.basepack) = 1, 'overall', coalesce(p.basepack, 'unspecified')) AS basepack,
       count(*) AS plan_rows, sum(tgt_cs) AS tgt_cs, sum(tgt_cr) AS tgt_cr
FROM plan_lines p GROUP BY kpi_month, CUBE (p.town, p.basepack)
