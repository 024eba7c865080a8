SELECT b.ticker, b.window_start, b.close, p.window_start AS prior_start, p.close AS prior_close,
       (b.close - p.close) / p.close * 100 AS change_pct
FROM topic_moves b ASOF JOIN topic_moves p ON p.ticker = b.ticker AND p.start_ms <= b.start_ms - 300000
WHERE b.start_ms - p.start_ms <= 2100000 AND abs(change_pct) > 1 + 1e-9
