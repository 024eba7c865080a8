SELECT min(trade_id) AS first_trade_id, ticker, price, volume, trade_timestamp, count(*) AS copies,
       volume * (count(*) - 1) AS extra_volume, max(received_at) - min(received_at) AS spread_ms
FROM placed
GROUP BY ticker, price, volume, trade_timestamp
HAVING count(*) > 1
