-- uses: feeds, kpi_lines, trends
WITH low_days AS (
    SELECT *, (SELECT max(kpi_date) FROM order_lines) AS to_date FROM trend_rows
    WHERE kpi = 'fill_rate' AND sign(den) * (10 * num - 9 * den) < 0
      AND 'unspecified' NOT IN (town, basepack)
      AND town NOT IN (SELECT town FROM listed WHERE list_name = 'alert_exclude')
)
SELECT town, basepack, min(kpi_date) AS from_date, to_date, count(*)::INTEGER AS streak_days
FROM (
    SELECT * FROM low_days WHERE kpi_month = strftime(to_date, '%Y-%m')
    QUALIFY row_number() OVER (PARTITION BY town, basepack ORDER BY kpi_date DESC) = to_date - kpi_date + 1
) GROUP BY town, basepack, to_date HAVING count(*) >= 5
