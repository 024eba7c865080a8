SELECT source, count(*) AS records, count(DISTINCT nullif(url, '')) AS distinct_urls,
       median((received_at - published_at * 1000) / 1000) AS median_delay_s,
       count(*) FILTER (received_at - published_at * 1000 > 1200000) AS late_records,
       avg(score) AS avg_score
FROM news_articles JOIN archive_scores USING (news_id)
WHERE source IS NOT NULL
GROUP BY source
