-- uses: feeds, order_days, alerts
SELECT * FROM alerts
