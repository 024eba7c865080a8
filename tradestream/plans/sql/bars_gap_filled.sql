WITH grid AS (
    SELECT ticker, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute_at
    FROM stored_moves
    GROUP BY ticker, window_start::DATE
)
SELECT g.ticker, minute_at AS window_start,
       last_value(if(isfinite(close), close, NULL) IGNORE NULLS)
           OVER (PARTITION BY g.ticker, minute_at::DATE ORDER BY minute_at) AS close,
       if(b.ticker IS NULL, 0, total_volume) AS total_volume,
       if(b.ticker IS NULL, 0, trade_count) AS trade_count, b.ticker IS NULL AS is_filled
FROM grid g LEFT JOIN stored_moves b ON b.ticker = g.ticker AND b.window_start = minute_at
