SELECT trade_id, ticker AS msg_key, ticker, if(isfinite(price), price, NULL) AS price, volume,
       trade_timestamp, received_at
FROM trades
WHERE ticker IS NOT NULL
