SELECT ticker, window_start,
       CASE WHEN s.trade_count IS NULL THEN 'missing'
            WHEN t.trade_count IS NULL THEN 'extra'
            WHEN s.trade_count = t.trade_count
                 AND s.total_volume IS NOT DISTINCT FROM t.total_volume THEN 'equal'
            ELSE 'different' END AS status,
       s.trade_count AS stored_count, t.trade_count AS topic_count,
       s.total_volume AS stored_volume, t.total_volume AS topic_volume
FROM stored_moves s FULL JOIN topic_bars t USING (ticker, window_start)
WHERE window_start
      BETWEEN (SELECT date_trunc('minute', make_timestamp(min(epoch_us(appended_at)))) FROM trade_messages)
      AND (SELECT max(window_start) FROM stored_moves)
