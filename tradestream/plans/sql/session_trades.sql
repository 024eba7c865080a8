SELECT trade_id, ticker, price, volume, make_timestamp_ms(trade_timestamp) AS event_time
FROM trades
WHERE isodow(event_time) <= 5 AND event_time::TIME BETWEEN TIME '13:30:00' AND TIME '20:00:00'
