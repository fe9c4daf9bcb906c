-- uses: feeds, kpi_lines, periods
SELECT period_name, coalesce(l.town, 'unspecified') AS town, coalesce(l.basepack, 'unspecified') AS basepack,
       if(kpi_month = '2024-02', 2, 1) AS run_no, sum(num) AS proposed_qty, sum(den) AS norm_qty,
       1 - sum(num)::DOUBLE / nullif(sum(den), 0)::DOUBLE AS mix_quality
FROM period_lines l
WHERE kpi = 'mix_quality' AND period_name <> kpi_date::VARCHAR
  AND (kpi_month = '2024-02' OR received_at < TIMESTAMP '2024-02-05')
GROUP BY ALL
