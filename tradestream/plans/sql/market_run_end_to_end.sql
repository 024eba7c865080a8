WITH new_bars AS (
    SELECT ticker, floor(ms / 60000) AS minute_no, max(minute_no) OVER () - minute_no AS age,
           first(price ORDER BY ms, frame_id, element_index) AS open,
           last(price ORDER BY ms, frame_id, element_index) AS close,
           if(isfinite(open) AND isfinite(close) AND open <> 0, (close - open) / open * 100, NULL) AS move,
           count(*) AS prints, sum(volume) AS shares
    FROM feed_trades
    GROUP BY ticker, minute_no
),
traded AS (
    SELECT ticker, count(*) AS bars, sum(prints) AS prints, sum(shares) AS shares,
           last(close ORDER BY minute_no) AS last_close,
           stddev_samp(move) FILTER (age BETWEEN 2 AND 35) AS sd,
           (last(move ORDER BY minute_no) - avg(move) FILTER (age BETWEEN 2 AND 35)) / sd AS z
    FROM new_bars
    GROUP BY ticker
),
covered AS (
    SELECT ticker, count(*) AS articles, avg(score) AS avg_sentiment
    FROM feed_news JOIN text_scores ON origin = 'feed' AND id = url
    GROUP BY ticker
),
paired AS (
    SELECT ticker, count(*) AS pairs
    FROM feed_trades JOIN feed_news USING (ticker)
    WHERE ms - published_at * 1000 BETWEEN 0 AND 900000
    GROUP BY ticker
)
SELECT ticker, coalesce(bars, 0) AS bars, coalesce(prints, 0)::BIGINT AS trade_count,
       coalesce(shares, 0)::BIGINT AS total_volume, last_close, coalesce(articles, 0) AS articles,
       avg_sentiment, coalesce(pairs, 0) AS news_alerts,
       coalesce(sd > 1e-9 AND abs(z) > 2 + 1e-9, false)::BIGINT AS anomaly_alerts
FROM traded FULL JOIN covered USING (ticker) LEFT JOIN paired USING (ticker)
