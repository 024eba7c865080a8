WITH minutes AS (
    SELECT ticker, minute_ms, sum(volume) AS shares FROM placed WHERE volume > 0 GROUP BY ALL
)
SELECT ticker, make_timestamp_ms(minute_ms) AS window_start, shares::BIGINT AS total_volume,
       count(*) OVER baseline AS baseline_bars, avg(shares) OVER baseline AS avg_volume,
       shares / avg_volume AS ratio
FROM minutes
WINDOW baseline AS (
    PARTITION BY ticker ORDER BY minute_ms RANGE BETWEEN 1800000 PRECEDING AND 60000 PRECEDING
)
QUALIFY baseline_bars >= 5 AND shares * baseline_bars > 3 * sum(shares) OVER baseline
