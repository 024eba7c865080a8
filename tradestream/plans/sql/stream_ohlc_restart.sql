WITH delivered AS (
    SELECT *, epoch_us(appended_at) <= (SELECT us FROM halfway) AS is_early FROM topic_placed
),
watermark AS (SELECT max(ms) - 120000 AS ms FROM delivered WHERE is_early)
SELECT ticker, make_timestamp_ms(minute_ms) AS window_start,
       make_timestamp_ms(minute_ms + 60000) AS window_end,
       first(price ORDER BY ms, message_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ms, message_id) AS close, sum(volume)::BIGINT AS total_volume,
       count(*) AS trade_count
FROM delivered
WHERE is_early OR coalesce(minute_ms + 60000 > (SELECT ms FROM watermark), true)
GROUP BY ticker, minute_ms
