WITH smoothed AS (
    SELECT ticker, window_start, pct_move,
           sqrt(list_reduce(list(pct_move * pct_move) OVER (PARTITION BY ticker ORDER BY start_ms),
                            lambda so_far, square: 0.94 * so_far + 0.06 * square)) AS volatility
    FROM minute_bars
)
SELECT *, if(lag(volatility) OVER history > 1e-9, pct_move / lag(volatility) OVER history, NULL) AS shock
FROM smoothed
WINDOW history AS (PARTITION BY ticker ORDER BY window_start)
