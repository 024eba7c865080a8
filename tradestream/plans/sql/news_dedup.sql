SELECT DISTINCT ON (url) url, news_id, ticker, headline, summary, source, published_at, received_at,
       count(*) OVER (PARTITION BY url) AS copies
FROM news_articles
WHERE url <> ''
ORDER BY url, news_id
