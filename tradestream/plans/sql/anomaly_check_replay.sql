WITH seen AS (
    SELECT *, start_ms + 60000 * unnest(range(36)) AS check_ms FROM stored_moves
),
checks AS (
    SELECT ticker, check_ms, max(window_start) AS window_start, last(close ORDER BY start_ms) AS close,
           last(pct_move ORDER BY start_ms) AS move,
           stddev_samp(pct_move) FILTER (start_ms < check_ms - 60000) AS sd,
           (move - avg(pct_move) FILTER (start_ms < check_ms - 60000)) / sd AS z
    FROM seen
    WHERE check_ms <= (SELECT max(start_ms) FROM stored_moves)
    GROUP BY ticker, check_ms
)
SELECT ticker, window_start, close, move AS pct_move,
       make_timestamp_ms(min(check_ms)) AS first_flagged_at, arg_min(z, check_ms) AS z_score,
       count(*) AS times_flagged
FROM checks
WHERE sd > 1e-9 AND abs(z) > 2 + 1e-9
GROUP BY ALL
