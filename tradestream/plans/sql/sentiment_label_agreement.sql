SELECT label, count(*) AS articles,
       count(*) FILTER (CASE label WHEN 'positive' THEN score > 0 WHEN 'negative' THEN score < 0
                                   ELSE abs(score) < 0.3 END) AS agreeing,
       count(*) FILTER (score = 0) AS zero_scored, agreeing / count(*) AS agreement,
       avg(score) AS avg_score
FROM (SELECT DISTINCT * FROM news_labels) JOIN archive_scores USING (news_id)
WHERE label IN ('positive', 'negative', 'neutral')
GROUP BY label
