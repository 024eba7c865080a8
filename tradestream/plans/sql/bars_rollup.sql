SELECT bar_minutes, ticker, make_timestamp_ms(from_ms) AS window_start,
       make_timestamp_ms(from_ms + bar_minutes * 60000) AS window_end,
       first(open ORDER BY start_ms) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY start_ms) AS close, sum(total_volume)::BIGINT AS total_volume,
       sum(trade_count)::BIGINT AS trade_count, count(*) AS minute_bars
FROM (SELECT *, floor(start_ms / (bar_minutes * 60000))::BIGINT * bar_minutes * 60000 AS from_ms
      FROM (SELECT *, unnest([5, 60, 1440]) AS bar_minutes FROM stored_moves))
GROUP BY bar_minutes, ticker, from_ms
