SELECT ticker, date_trunc('hour', make_timestamp_ms(ms)) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       first(price ORDER BY ms, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ms, trade_id) AS close, sum(volume)::BIGINT AS total_volume,
       count(*) AS trade_count
FROM placed
GROUP BY ticker, window_start
