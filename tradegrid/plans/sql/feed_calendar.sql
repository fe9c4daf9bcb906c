-- uses: feeds
WITH fed AS (
    SELECT 'order_invoice' AS feed, kpi_date, file_id, received_at::DATE - kpi_date AS delay FROM order_lines
    UNION ALL
    SELECT 'replenishment', kpi_date, file_id, received_at::DATE - kpi_date FROM stock_lines
), calendar AS (
    SELECT feed, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS kpi_date
    FROM (SELECT DISTINCT feed, date_trunc('month', kpi_date)::DATE AS first_day FROM fed)
)
SELECT feed, kpi_date,
       strftime(kpi_date, '%Y-%m-TDP') || least(3, (day(kpi_date) + 9) // 10) AS tdp_name,
       count(file_id) AS row_count, count(DISTINCT file_id) AS file_count,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM calendar
JOIN (SELECT feed, max(kpi_date) AS latest FROM fed GROUP BY feed) USING (feed)
LEFT JOIN fed USING (feed, kpi_date)
WHERE kpi_date <= latest GROUP BY feed, kpi_date
