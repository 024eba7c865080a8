SELECT * FROM alert_messages
