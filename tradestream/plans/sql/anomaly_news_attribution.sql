SELECT b.ticker, window_start, pct_move, z_score, count(a.news_id) AS news_count,
       last(a.news_id ORDER BY news_ms, a.news_id) AS news_id,
       if(news_count > 0, 'news', 'unknown') AS cause
FROM scored_bars b
LEFT JOIN articles a ON a.ticker = b.ticker AND news_ms BETWEEN start_ms - 900000 AND start_ms + 59999
WHERE abs(z_score) > 2 + 1e-9
GROUP BY b.ticker, window_start, pct_move, z_score
