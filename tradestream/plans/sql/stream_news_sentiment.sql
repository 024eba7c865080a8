SELECT message_id, ticker, headline, score AS sentiment_score, published_at
FROM topic_news JOIN topic_scores USING (message_id)
