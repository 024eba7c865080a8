WITH settings AS (
    SELECT lookback_minutes, unnest([2, 2.5, 3, 4])::DOUBLE AS threshold
    FROM (VALUES (15), (35), (60)) lookbacks(lookback_minutes)
),
scored AS (
    SELECT ticker, lookback_minutes, stddev_samp(pct_move) OVER baseline AS sd,
           if(sd > 1e-9, abs(pct_move - avg(pct_move) OVER baseline) / sd, NULL) AS z,
           EXISTS (SELECT 1 FROM news_articles n
                   WHERE n.ticker = b.ticker
                     AND published_at * 1000 BETWEEN start_ms - 900000 AND start_ms + 59999) AS after_news
    FROM (SELECT *, unnest([15, 35, 60]) AS lookback_minutes FROM minute_bars) b
    WINDOW baseline AS (
        PARTITION BY ticker, lookback_minutes ORDER BY start_ms
        RANGE BETWEEN lookback_minutes * 60000 PRECEDING AND 120000 PRECEDING
    )
)
SELECT lookback_minutes, threshold, count(z) AS scored_bars,
       count(*) FILTER (z > threshold + 1e-9) AS flagged_bars,
       count(DISTINCT ticker) FILTER (z > threshold + 1e-9) AS flagged_tickers,
       count(*) FILTER (z > threshold + 1e-9 AND after_news) AS flagged_after_news
FROM settings LEFT JOIN scored USING (lookback_minutes)
GROUP BY lookback_minutes, threshold
