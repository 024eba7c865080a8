SELECT trade_id, news_id, t.ticker, price, headline, make_timestamp_ms(ms) AS event_time,
       make_timestamp_ms(published_at * 1000) AS news_time, ms - published_at * 1000 AS news_age_ms
FROM placed t
JOIN news_articles n
  ON n.ticker = t.ticker AND ms BETWEEN published_at * 1000 AND published_at * 1000 + 900000
