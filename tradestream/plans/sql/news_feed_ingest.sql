SELECT url, poll_id, ticker AS msg_key, ticker, headline, summary, source, published_at, received_at
FROM feed_news
