WITH walked AS (
    SELECT *, make_timestamp_ms(ms)::DATE AS trade_day,
           max(price) OVER (PARTITION BY ticker, trade_day ORDER BY ms, trade_id) AS peak
    FROM priced
),
days AS (
    SELECT ticker, trade_day, first(price ORDER BY ms, trade_id) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ms, trade_id) AS close, count(*) AS trade_count,
           sum(volume)::BIGINT AS total_volume, sum(price * volume) / nullif(sum(volume), 0) AS vwap,
           max((peak - price) / peak * 100) AS max_drawdown_pct
    FROM walked
    GROUP BY ticker, trade_day
)
SELECT * EXCLUDE (max_drawdown_pct),
       (close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_day) - 1) * 100 AS change_pct,
       max_drawdown_pct
FROM days
