-- uses: feeds, order_days
SELECT town, basepack, last_date, (count(*) FILTER (low_since = last_date - kpi_date + 1))::INTEGER AS streak_days,
       streak_days >= 5 AS alerting
FROM (
    SELECT *, max(kpi_date) OVER back AS last_date, count(*) FILTER (low) OVER back AS low_since
    FROM order_days WINDOW back AS (PARTITION BY town, basepack ORDER BY kpi_date DESC)
)
WHERE kpi_month = strftime(last_date, '%Y-%m') GROUP BY town, basepack, last_date
