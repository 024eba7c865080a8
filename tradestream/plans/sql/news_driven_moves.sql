WITH moved AS (
    SELECT b.*, p.close AS prior_close, (b.close - p.close) / p.close * 100 AS change_pct
    FROM minute_bars b ASOF JOIN minute_bars p ON p.ticker = b.ticker AND p.start_ms <= b.start_ms - 300000
)
SELECT b.ticker, window_start, close, prior_close, change_pct, count(*) AS news_count,
       last(a.news_id ORDER BY news_ms, a.news_id) AS news_id,
       last(headline ORDER BY news_ms, a.news_id) AS headline
FROM moved b
JOIN articles a ON a.ticker = b.ticker AND news_ms BETWEEN start_ms - 900000 AND start_ms + 59999
WHERE abs(change_pct) > 1 + 1e-9
GROUP BY ALL
