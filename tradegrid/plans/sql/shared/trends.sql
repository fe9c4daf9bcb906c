-- Daily sums at the three levels, monthly benchmarks, and the trend with a list entry per day.
trend_days AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, kpi_date, coalesce(d.town, 'unspecified') AS town,
           coalesce(d.basepack, 'unspecified') AS basepack,
           num, CASE kpi WHEN 'achievement' THEN tgt_cs ELSE den END AS den
    FROM (
        SELECT kpi, kpi_month, kpi_date, town, basepack, sum(num) AS num, sum(den) AS den
        FROM kpi_lines GROUP BY ALL
    ) d LEFT JOIN plan_cells p USING (kpi_month, town, basepack)
    WHERE kpi <> 'achievement' OR p.town IS NOT NULL
),
trend_rows AS NOT MATERIALIZED (
    SELECT *, num::DOUBLE / nullif(den, 0)::DOUBLE AS ratio
    FROM (
        SELECT * FROM trend_days
        UNION ALL
        SELECT kpi, kpi_month, kpi_date, town, 'overall', sum(num), sum(den) FROM trend_days GROUP BY ALL
        UNION ALL
        SELECT kpi, kpi_month, kpi_date, 'overall', basepack, sum(num), sum(den) FROM trend_days GROUP BY ALL
    )
),
month_sums AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, num AS numerator,
           CASE kpi WHEN 'achievement' THEN tgt_cs ELSE den END AS denominator,
           numerator::DOUBLE / nullif(denominator, 0)::DOUBLE AS month_ratio
    FROM (SELECT kpi, kpi_month, sum(num) AS num, sum(den) AS den FROM kpi_lines GROUP BY ALL)
    LEFT JOIN (SELECT kpi_month, sum(tgt_cs) AS tgt_cs FROM plan_lines GROUP BY ALL) USING (kpi_month)
),
trend_lists AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, town, basepack, map_from_entries(list((day(kpi_date),
               CASE kpi WHEN 'stock' THEN coalesce(num::DOUBLE, -1)
                        WHEN 'mix_quality' THEN coalesce(1 - ratio, -0.01)
                        ELSE coalesce(ratio, -0.01) END))) AS v
    FROM (SELECT DISTINCT kpi, kpi_month, town, basepack FROM trend_rows)
    JOIN (SELECT DISTINCT kpi, kpi_month, kpi_date FROM kpi_lines) USING (kpi, kpi_month)
    LEFT JOIN trend_rows USING (kpi, kpi_month, kpi_date, town, basepack)
    GROUP BY kpi, kpi_month, town, basepack
),
trend_sheets AS NOT MATERIALIZED (
    SELECT kpi, kpi_month, town, basepack,
           v[1] AS d01, v[2] AS d02, v[3] AS d03, v[4] AS d04, v[5] AS d05, v[6] AS d06, v[7] AS d07,
           v[8] AS d08, v[9] AS d09, v[10] AS d10, v[11] AS d11, v[12] AS d12, v[13] AS d13,
           v[14] AS d14, v[15] AS d15, v[16] AS d16, v[17] AS d17, v[18] AS d18, v[19] AS d19,
           v[20] AS d20, v[21] AS d21, v[22] AS d22, v[23] AS d23, v[24] AS d24, v[25] AS d25,
           v[26] AS d26, v[27] AS d27, v[28] AS d28, v[29] AS d29, v[30] AS d30, v[31] AS d31
    FROM trend_lists
)
