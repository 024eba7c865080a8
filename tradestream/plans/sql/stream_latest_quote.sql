SELECT ticker, last(price ORDER BY ms, message_id) AS last_price,
       make_timestamp_ms(max(ms)) AS last_trade_at,
       last(message_id ORDER BY ms, message_id) AS last_message_id, max(price) AS high,
       min(price) AS low, count(*) AS trade_count, sum(greatest(volume, 0))::BIGINT AS total_volume
FROM topic_priced
GROUP BY ticker
