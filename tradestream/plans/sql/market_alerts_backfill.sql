SELECT t.ticker, price, headline, make_timestamp_ms(ms) AS event_time, 'news_correlated' AS alert_type
FROM priced t JOIN articles a ON a.ticker = t.ticker AND ms BETWEEN news_ms AND news_ms + 900000
UNION ALL
SELECT ticker, close, printf('Statistical anomaly: %.2f%% move (z-score %.2f)', pct_move, z_score),
       make_timestamp_ms(start_ms + 60000), 'statistical_anomaly'
FROM scored_bars
WHERE abs(z_score) > 2 + 1e-9
