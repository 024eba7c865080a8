SELECT n.message_id AS news_message_id, n.ticker, make_timestamp_ms(news_ms) AS news_time,
       count(t.message_id) AS trade_count, sum(greatest(volume, 0))::BIGINT AS total_volume,
       make_timestamp_ms(min(ms)) AS first_trade_at
FROM topic_news n
LEFT JOIN topic_trades t ON t.ticker = n.ticker AND ms BETWEEN news_ms AND news_ms + 900000
WHERE n.ticker IS NOT NULL AND news_ms IS NOT NULL
GROUP BY ALL
