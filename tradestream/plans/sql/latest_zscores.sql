SELECT ticker, window_start, price AS close, move AS pct_move, avg_move, stddev_move, z_score
FROM latest_scores
