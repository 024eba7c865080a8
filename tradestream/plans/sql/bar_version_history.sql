WITH committed AS (
    SELECT *, (floor(epoch_us(appended_at) / 30000000)::BIGINT + 1) * 30000 AS commit_ms
    FROM topic_placed
)
SELECT c.ticker, make_timestamp_ms(c.minute_ms) AS window_start, (row_number() OVER bar)::INT AS version,
       make_timestamp_ms(c.commit_ms) AS valid_from,
       make_timestamp_ms(lead(c.commit_ms) OVER bar) AS valid_to,
       first(price ORDER BY ms, message_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ms, message_id) AS close, sum(volume)::BIGINT AS total_volume,
       count(*) AS trade_count
FROM (SELECT DISTINCT ticker, minute_ms, commit_ms FROM committed) c
JOIN committed t ON t.ticker = c.ticker AND t.minute_ms = c.minute_ms AND t.commit_ms <= c.commit_ms
GROUP BY c.ticker, c.minute_ms, c.commit_ms
WINDOW bar AS (PARTITION BY c.ticker, c.minute_ms ORDER BY c.commit_ms)
