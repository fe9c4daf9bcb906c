-- uses: feeds
SELECT kpi_month AS plan_month, basepack, coalesce(min(p.category), 'unspecified') AS category,
       list_sort(list_distinct(list(p.category))) AS categories,
       count(DISTINCT p.category) > 1 AS conflicting
FROM plan_lines p WHERE basepack IS NOT NULL GROUP BY kpi_month, basepack
