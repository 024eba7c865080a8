WITH minutes AS (
    SELECT ticker, minute_ms, count(step) AS return_count, coalesce(sum(step * step), 0) AS squares
    FROM (SELECT *, 100 * ln(price / lag(price) OVER (
                     PARTITION BY ticker, floor(ms / 86400000) ORDER BY ms, trade_id)) AS step
          FROM priced)
    GROUP BY ticker, minute_ms
)
SELECT ticker, make_timestamp_ms(minute_ms) AS window_start, return_count, sqrt(squares) AS volatility,
       sqrt(sum(squares) OVER (PARTITION BY ticker ORDER BY minute_ms RANGE 1740000 PRECEDING))
           AS volatility_30min
FROM minutes
