SELECT ticker, window_start, price, move AS pct_move, avg_move, stddev_move, z_score,
       printf('Statistical anomaly: %.2f%% move (z-score %.2f)', move, z_score) AS headline,
       make_timestamp_ms(checked_ms) AS event_time, 'statistical_anomaly' AS alert_type
FROM latest_scores
WHERE abs(z_score) > 2 + 1e-9
