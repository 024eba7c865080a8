SELECT row_number() OVER (ORDER BY event_time, alert_id)::INT AS send_order, *
FROM (SELECT * FROM alert_messages ORDER BY event_time DESC, alert_id DESC LIMIT 20)
