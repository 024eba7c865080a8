SELECT ticker, window_start, close AS price, pct_move,
       (pct_move - avg(pct_move) OVER baseline) / stddev_samp(pct_move) OVER baseline AS z_score,
       printf('Statistical anomaly: %.2f%% move (z-score %.2f)', pct_move, z_score) AS headline,
       make_timestamp_ms(start_ms + 60000) AS event_time, 'statistical_anomaly' AS alert_type
FROM topic_moves
WINDOW baseline AS (
    PARTITION BY ticker ORDER BY start_ms RANGE BETWEEN 2100000 PRECEDING AND 120000 PRECEDING
)
QUALIFY stddev_samp(pct_move) OVER baseline > 1e-9 AND abs(z_score) > 2 + 1e-9
