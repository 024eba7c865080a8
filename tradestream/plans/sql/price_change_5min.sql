SELECT t.trade_id, t.ticker, make_timestamp_ms(t.ms) AS event_time, t.price,
       p.trade_id AS prior_trade_id, p.price AS prior_price,
       (t.price - p.price) / p.price * 100 AS change_pct
FROM priced t ASOF LEFT JOIN last_per_instant p ON p.ticker = t.ticker AND p.ms <= t.ms - 300000
