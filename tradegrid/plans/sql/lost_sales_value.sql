-- uses: feeds, order_days
WITH losses AS (
    SELECT kpi_month, town, basepack, sum(shortfall) AS lost_cases, count(*)::INTEGER AS short_days
    FROM order_days WHERE shortfall > 0 GROUP BY ALL
), prices AS (
    SELECT kpi_month, basepack, (sum(tgt_cr) * 1000000000000)::HUGEINT AS value_units,
           nullif(sum(tgt_cs) * 1000000, 0)::HUGEINT AS case_units
    FROM plan_lines WHERE town IS NOT NULL AND tgt_cs IS NOT NULL AND tgt_cr IS NOT NULL GROUP BY ALL
), valued AS (
    SELECT losses.*, (lost_cases * 1000000)::HUGEINT * value_units AS product,
           ((product // case_units)::DOUBLE + (product % case_units)::DOUBLE / case_units) / 1e12 AS lost_value
    FROM losses LEFT JOIN prices USING (kpi_month, basepack)
)
SELECT * EXCLUDE (product),
       row_number() OVER (PARTITION BY kpi_month, town
                          ORDER BY lost_value DESC NULLS LAST, basepack)::INTEGER AS loss_rank
FROM valued
