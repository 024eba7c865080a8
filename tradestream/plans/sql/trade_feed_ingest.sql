SELECT frame_id, element_index, ticker AS msg_key, ticker, price, volume, ms AS trade_timestamp,
       received_at
FROM feed_trades
