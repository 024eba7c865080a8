SELECT message_id, ticker, price, volume, ms AS trade_timestamp, received_at,
       make_timestamp_ms(ms) AS event_time
FROM topic_trades
