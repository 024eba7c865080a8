SELECT ticker, window_start, close, pct_move, baseline_bars, avg_move, stddev_move, z_score,
       coalesce(abs(z_score) > 2 + 1e-9, false) AS is_anomaly
FROM scored_bars
