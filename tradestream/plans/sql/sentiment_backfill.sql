SELECT news_id, ticker, headline, score AS sentiment_score, published_at
FROM news_articles JOIN archive_scores USING (news_id)
