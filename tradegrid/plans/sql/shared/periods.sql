-- Each line in each of its periods with blanks filled, the periods that are due, and their cells.
period_lines AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(num, blank) AS num, coalesce(den, blank) AS den),
           unnest(CASE kpi WHEN 'stock' THEN [kpi_date::VARCHAR] ELSE [
               kpi_date::VARCHAR,
               kpi_month || '-MTD',
               kpi_month || CASE WHEN day(kpi_date) <= 10 THEN '-TDP1'
                                 WHEN day(kpi_date) <= 20 THEN '-TDP2' ELSE '-TDP3' END
           ] END) AS period_name
    FROM kpi_lines
),
periods AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, kpi_date::VARCHAR AS period_name FROM kpi_lines
    UNION
    SELECT kpi, kpi_month, kpi_month || unnest(['-MTD', '-TDP1', '-TDP2', '-TDP3'])
    FROM (SELECT DISTINCT kpi, kpi_month FROM kpi_lines WHERE kpi <> 'stock')
),
period_cells AS NOT MATERIALIZED (
    SELECT c.* REPLACE (CASE kpi WHEN 'achievement' THEN tgt_cs ELSE den END AS den)
    FROM (
        SELECT kpi, kpi_month, period_name, town, basepack, sum(num) AS num, sum(den) AS den
        FROM period_lines GROUP BY ALL
    ) c LEFT JOIN plan_cells USING (kpi_month, town, basepack)
)
