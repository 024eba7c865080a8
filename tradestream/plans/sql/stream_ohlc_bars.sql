SELECT * FROM topic_bars
UNION ALL
SELECT * EXCLUDE (updated_at, start_ms, pct_move)
FROM stored_moves ANTI JOIN topic_bars USING (ticker, window_start)
