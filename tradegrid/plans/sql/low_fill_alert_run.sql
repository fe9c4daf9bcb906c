-- uses: feeds, order_days, alerts
SELECT *, town || ': these products were filled below 90% on each of the 5 days up to ' || alert_date
          || '.' || chr(10) || pack_list AS message
FROM (
    SELECT town, alert_date, list(basepack ORDER BY alert_rank) AS basepacks,
           string_agg('- ' || basepack, chr(10) ORDER BY alert_rank) AS pack_list
    FROM alerts
    WHERE alert_date = (SELECT max(kpi_date) FROM order_lines)
      AND town IN (SELECT town FROM listed WHERE list_name = 'alert_focus')
    GROUP BY town, alert_date
)
