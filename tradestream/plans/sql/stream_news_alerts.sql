SELECT t.message_id AS trade_message_id, n.message_id AS news_message_id, t.ticker, price, headline,
       make_timestamp_ms(ms) AS event_time, 'news_correlated' AS alert_type
FROM topic_trades t JOIN topic_news n ON n.ticker = t.ticker AND ms BETWEEN news_ms AND news_ms + 900000
