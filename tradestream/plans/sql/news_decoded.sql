SELECT message_id, ticker, headline, summary, source, url, published_at, received_at,
       make_timestamp_ms(news_ms) AS news_time
FROM topic_news
