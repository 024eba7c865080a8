WITH traded AS (
    SELECT *, epoch_us(appended_at) <= (SELECT us FROM halfway) AS is_early FROM topic_placed
),
published AS (
    SELECT *, epoch_us(appended_at) <= (SELECT us FROM halfway) AS is_early
    FROM topic_news
    WHERE ticker IS NOT NULL
),
watermark AS (
    SELECT if(count(ms) = 2, min(ms), NULL) AS ms
    FROM (SELECT max(ms) - 120000 AS ms FROM traded WHERE is_early
          UNION ALL SELECT max(news_ms) - 1200000 FROM published WHERE is_early)
)
SELECT t.message_id AS trade_message_id, n.message_id AS news_message_id, t.ticker, price, headline,
       make_timestamp_ms(ms) AS event_time
FROM traded t JOIN published n ON n.ticker = t.ticker AND ms BETWEEN news_ms AND news_ms + 900000
WHERE (t.is_early OR coalesce(t.ms > (SELECT ms FROM watermark), true))
  AND (n.is_early OR coalesce(news_ms > (SELECT ms FROM watermark), true))
