SELECT b.ticker, window_start, pct_move, count(*) AS news_count, avg(score) AS avg_score
FROM topic_moves b
JOIN (SELECT * FROM topic_news JOIN topic_scores USING (message_id)) n
  ON n.ticker = b.ticker AND news_ms BETWEEN start_ms - 900000 AND start_ms + 59999
GROUP BY ALL
