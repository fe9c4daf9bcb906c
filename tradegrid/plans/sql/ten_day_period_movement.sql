-- uses: feeds
WITH rates AS (
    SELECT kpi_month, 1 + (day(kpi_date) > 10)::INTEGER + (day(kpi_date) > 20)::INTEGER AS tdp,
           3 * (12 * year(kpi_date) + month(kpi_date)) AS month_no,
           coalesce(o.town, 'unspecified') AS town, coalesce(o.basepack, 'unspecified') AS basepack,
           sum(inv_qty)::DOUBLE / nullif(sum(ord_qty), 0)::DOUBLE AS rate,
           sign(sum(ord_qty)) * (10 * sum(inv_qty) - 9 * sum(ord_qty)) < 0 AS low
    FROM order_lines o GROUP BY ALL
)
SELECT r.kpi_month || '-TDP' || r.tdp AS period_name, r.town, r.basepack,
       r.rate AS fill_rate, p.rate AS previous_rate,
       if(r.rate + p.rate IS NULL, 'unknown',
          ['fine', 'fell', 'recovered', 'still_low'][1 + r.low::INTEGER + 2 * p.low::INTEGER]) AS movement
FROM rates r LEFT JOIN rates p
  ON p.town = r.town AND p.basepack = r.basepack AND p.month_no + p.tdp + 1 = r.month_no + r.tdp
