-- uses: feeds, kpi_lines, periods
WITH seen AS (
    SELECT kpi_month, period_name, count(DISTINCT (town, basepack)) AS cells FROM period_lines
    WHERE kpi = 'fill_rate' AND received_at < TIMESTAMP '2024-02-15' GROUP BY ALL
), due AS (
    SELECT period_name, kpi_month, cells,
           CASE WHEN period_name LIKE '%MTD' THEN 'mtd' WHEN period_name LIKE '%TDP_' THEN 'tdp' ELSE 'day' END AS grain,
           if(grain = 'day', cells IS NOT NULL, kpi_month IN (SELECT kpi_month FROM seen)) AS published
    FROM periods LEFT JOIN seen USING (kpi_month, period_name) WHERE kpi = 'fill_rate'
)
SELECT period_name, kpi_month, grain, CASE WHEN published THEN coalesce(cells, 0) END AS published_cells,
       CASE WHEN NOT published THEN 'add' WHEN grain = 'day' THEN 'keep' ELSE 'replace' END AS next_action
FROM due
