SELECT alert_id, row_number() OVER (ORDER BY alert_id) AS send_order, ticker, price, headline,
       event_time, alert_type
FROM alerts
WHERE alert_id > (SELECT min(alert_id) FROM alerts
                  WHERE event_time >= (SELECT max(event_time) - INTERVAL 60 MINUTES FROM alerts))
