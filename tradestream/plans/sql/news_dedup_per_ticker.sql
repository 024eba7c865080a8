SELECT ticker, base_url, news_id, headline, published_at,
       count(*) OVER (PARTITION BY ticker, base_url) AS copies,
       count(DISTINCT ticker) OVER (PARTITION BY base_url) AS ticker_count,
       news_id = min(news_id) OVER (PARTITION BY base_url) AS first_for_url
FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS base_url FROM news_articles)
WHERE ticker IS NOT NULL AND base_url <> ''
QUALIFY news_id = min(news_id) OVER (PARTITION BY ticker, base_url)
