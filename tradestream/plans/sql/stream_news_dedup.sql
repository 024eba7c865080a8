SELECT DISTINCT ON (url) message_id, url, ticker, headline, summary, source, published_at, received_at
FROM topic_news
WHERE url <> ''
ORDER BY url, message_id
