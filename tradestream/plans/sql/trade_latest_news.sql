SELECT trade_id, t.ticker, count(a.news_id) AS news_count,
       last(a.news_id ORDER BY news_ms, a.news_id) AS news_id,
       last(score ORDER BY news_ms, a.news_id) AS sentiment_score
FROM trades t
LEFT JOIN (SELECT * FROM articles JOIN archive_scores USING (news_id)) a
  ON a.ticker = t.ticker AND trade_timestamp BETWEEN news_ms AND news_ms + 900000
GROUP BY trade_id, t.ticker
