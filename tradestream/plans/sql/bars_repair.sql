WITH rebuilt AS (
    SELECT * FROM topic_bars
    WHERE epoch_us(window_start) >= (SELECT min(epoch_us(appended_at)) FROM trade_messages)
)
SELECT * FROM rebuilt
UNION ALL
SELECT ticker, window_start, window_end, open, high, low, close, total_volume, trade_count
FROM stored_moves ANTI JOIN rebuilt USING (ticker, window_start)
