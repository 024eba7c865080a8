SELECT ticker, date_trunc('hour', make_timestamp_ms(news_ms)) AS window_start, count(*) AS articles,
       count(*) FILTER (score > 0) AS positive_articles,
       count(*) FILTER (score < 0) AS negative_articles, avg(score) AS avg_score,
       sum(sum(score)) OVER last_day / sum(count(*)) OVER last_day AS avg_score_24h
FROM articles JOIN archive_scores USING (news_id)
GROUP BY ticker, window_start
WINDOW last_day AS (PARTITION BY ticker ORDER BY window_start RANGE INTERVAL 23 HOURS PRECEDING)
