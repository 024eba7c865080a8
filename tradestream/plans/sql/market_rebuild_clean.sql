WITH counted AS (
    SELECT *, trade_id > min(trade_id) OVER (PARTITION BY ticker, price, volume, ms) AS repeated,
           if(NOT repeated AND isfinite(price) AND price > 0, price, NULL) AS usable
    FROM placed
),
judged AS (
    SELECT *, usable IS NOT NULL AND (
               count(usable) OVER near < 5
               OR abs((price - median(usable) OVER near) / median(usable) OVER near * 100) <= 3 + 1e-9
           ) AS clean
    FROM counted
    WINDOW near AS (PARTITION BY ticker, floor(ms / 300000))
),
clean_bars AS (
    SELECT ticker, minute_ms, first(price ORDER BY ms, trade_id) AS open,
           last(price ORDER BY ms, trade_id) AS close, (close - open) / open * 100 AS move
    FROM judged
    WHERE clean
    GROUP BY ticker, minute_ms
),
facts AS (
    SELECT ticker, ms, if(repeated, 'repeated', if(clean, 'clean', 'bad')) AS fact, NULL::DOUBLE AS x
    FROM judged
    UNION ALL
    SELECT ticker, minute_ms, 'bar', close FROM clean_bars
    UNION ALL
    SELECT ticker, news_ms, 'article', score FROM articles JOIN archive_scores USING (news_id)
    UNION ALL
    SELECT t.ticker, ms, 'news alert', NULL
    FROM judged t JOIN articles a ON a.ticker = t.ticker AND ms BETWEEN news_ms AND news_ms + 900000
    WHERE clean
    UNION ALL
    SELECT ticker, minute_ms, 'anomaly', NULL
    FROM clean_bars
    WINDOW past AS (
        PARTITION BY ticker ORDER BY minute_ms RANGE BETWEEN 2100000 PRECEDING AND 120000 PRECEDING
    )
    QUALIFY stddev_samp(move) OVER past > 1e-9
        AND abs((move - avg(move) OVER past) / stddev_samp(move) OVER past) > 2 + 1e-9
)
SELECT ticker, make_timestamp_ms(ms)::DATE AS trade_day,
       count(*) FILTER (fact IN ('repeated', 'bad', 'clean')) AS raw_trades,
       count(*) FILTER (fact = 'repeated') AS repeated_trades,
       count(*) FILTER (fact = 'bad') AS bad_trades,
       count(*) FILTER (fact = 'clean') AS clean_trades,
       count(*) FILTER (fact = 'bar') AS bars,
       last(x ORDER BY ms) FILTER (fact = 'bar') AS last_close,
       count(*) FILTER (fact = 'article') AS articles,
       avg(x) FILTER (fact = 'article') AS avg_sentiment,
       count(*) FILTER (fact = 'news alert') AS news_alerts,
       count(*) FILTER (fact = 'anomaly') AS anomaly_alerts
FROM facts
GROUP BY ticker, trade_day
