-- Views that several statements share. Times are epoch milliseconds until a result is formed.
WITH RECURSIVE
placed AS (
    SELECT *, trade_timestamp AS ms, floor(ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM trades
    WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
),
priced AS (
    SELECT * REPLACE (greatest(volume, 0) AS volume) FROM placed WHERE isfinite(price) AND price > 0
),
sized_bars AS (
    SELECT width, ticker, floor(ms / width)::BIGINT * width AS start_ms,
           make_timestamp_ms(start_ms) AS window_start,
           first(price ORDER BY ms, trade_id) AS open, last(price ORDER BY ms, trade_id) AS close,
           max(price) AS high, min(price) AS low, (close - open) / open * 100 AS pct_move,
           sum(volume)::BIGINT AS total_volume, count(*) AS trade_count
    FROM (SELECT *, unnest([60000, 300000, 3600000]) AS width FROM priced)
    GROUP BY width, ticker, start_ms
),
minute_bars AS (SELECT * FROM sized_bars WHERE width = 60000),
scored_bars AS (
    SELECT *, count(*) OVER baseline AS baseline_bars, avg(pct_move) OVER baseline AS avg_move,
           stddev_samp(pct_move) OVER baseline AS stddev_move,
           CASE WHEN stddev_move > 1e-9 THEN (pct_move - avg_move) / stddev_move END AS z_score
    FROM minute_bars
    WINDOW baseline AS (
        PARTITION BY ticker ORDER BY start_ms RANGE BETWEEN 2100000 PRECEDING AND 120000 PRECEDING
    )
),
stored_moves AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                      make_timestamp(epoch_us(window_end)) AS window_end),
           epoch_ms(window_start) AS start_ms,
           CASE WHEN isfinite(open) AND isfinite(close) AND open <> 0
                THEN (close - open) / open * 100 END AS pct_move
    FROM stored_bars
),
latest_scores AS (
    SELECT ticker, max(window_start) AS window_start, last(close ORDER BY start_ms) AS price,
           last(pct_move ORDER BY start_ms) AS move, max(as_of) AS checked_ms,
           avg(pct_move) FILTER (start_ms < as_of - 60000) AS avg_move,
           stddev_samp(pct_move) FILTER (start_ms < as_of - 60000) AS stddev_move,
           CASE WHEN stddev_move > 1e-9 THEN (move - avg_move) / stddev_move END AS z_score
    FROM (SELECT *, max(start_ms) OVER () AS as_of FROM stored_moves)
    WHERE start_ms >= as_of - 2100000
    GROUP BY ticker
),
alerts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
           coalesce(alert_type, 'news_correlated') AS kind
    FROM stored_alerts
),
alert_messages AS (
    SELECT alert_id, ticker, event_time,
           '🚨 ' || ticker || ' @ $' || if(isfinite(price), printf('%.2f', price), 'n/a')
           || ' - possible news-driven move: "' || coalesce(headline, 'n/a') || '" ('
           || replace(strftime(event_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || ')' AS message
    FROM alerts
),
messages AS (
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN msg_value END AS doc
    FROM (SELECT 'trades' AS topic, * FROM trade_messages
          UNION ALL SELECT 'news', * FROM news_messages)
),
topic_trades AS (
    SELECT *, doc ->> 'ticker' AS ticker,
           if(json_type(doc, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), doc ->> 'price', NULL)::DOUBLE AS price,
           if(json_type(doc, 'volume') LIKE '%BIGINT', doc ->> 'volume', NULL)::BIGINT AS volume,
           if(json_type(doc, 'trade_timestamp') LIKE '%BIGINT', doc ->> 'trade_timestamp', NULL)::BIGINT AS ms,
           if(json_type(doc, 'received_at') LIKE '%BIGINT', doc ->> 'received_at', NULL)::BIGINT AS received_at,
           floor(ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM messages
    WHERE topic = 'trades'
),
topic_placed AS (SELECT * FROM topic_trades WHERE ticker IS NOT NULL AND ms IS NOT NULL),
topic_priced AS (SELECT * FROM topic_placed WHERE isfinite(price) AND price > 0),
topic_bars AS (
    SELECT ticker, make_timestamp_ms(minute_ms) AS window_start,
           make_timestamp_ms(minute_ms + 60000) AS window_end,
           first(price ORDER BY ms, message_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ms, message_id) AS close, sum(volume)::BIGINT AS total_volume,
           count(*) AS trade_count
    FROM topic_placed
    GROUP BY ticker, minute_ms
),
topic_moves AS (
    SELECT ticker, minute_ms AS start_ms, make_timestamp_ms(minute_ms) AS window_start,
           first(price ORDER BY ms, message_id) AS open, last(price ORDER BY ms, message_id) AS close,
           (close - open) / open * 100 AS pct_move
    FROM topic_priced
    GROUP BY ticker, minute_ms
),
topic_news AS (
    SELECT *, doc ->> 'ticker' AS ticker, doc ->> 'headline' AS headline,
           doc ->> 'summary' AS summary, doc ->> 'source' AS source, doc ->> 'url' AS url,
           if(json_type(doc, 'published_at') LIKE '%BIGINT', doc ->> 'published_at', NULL)::BIGINT AS published_at,
           if(json_type(doc, 'received_at') LIKE '%BIGINT', doc ->> 'received_at', NULL)::BIGINT AS received_at,
           published_at * 1000 AS news_ms
    FROM messages
    WHERE topic = 'news'
),
halfway AS (
    SELECT (min(epoch_us(appended_at)) + max(epoch_us(appended_at))) // 2 AS us FROM trade_messages
),
feed_trades AS (
    SELECT frame_id, element_index::INT AS element_index, doc ->> 's' AS ticker,
           if(json_type(doc, 'p') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), doc ->> 'p', NULL)::DOUBLE AS price,
           if(json_type(doc, 'v') LIKE '%BIGINT', doc ->> 'v', NULL)::BIGINT AS volume,
           if(json_type(doc, 't') LIKE '%BIGINT', doc ->> 't', NULL)::BIGINT AS ms, received_at
    FROM (
        SELECT frame_id, received_at, unnest(elements) AS doc,
               generate_subscripts(elements, 1) - 1 AS element_index
        FROM (SELECT *, json_extract(try_cast(frame_text AS JSON), '$.data[*]') AS elements
              FROM trade_frames
              WHERE (try_cast(frame_text AS JSON) ->> 'type') = 'trade')
    )
    WHERE ticker IS NOT NULL AND ms IS NOT NULL
),
polls AS (
    SELECT *, try_cast(body_text AS JSON) AS body,
           coalesce(http_status < 400 AND json_type(body) = 'ARRAY', false) AS succeeded
    FROM news_polls
),
listings AS (
    SELECT *, doc ->> 'url' AS url, doc ->> 'headline' AS headline, doc ->> 'summary' AS summary,
           doc ->> 'source' AS source,
           if(json_type(doc, 'datetime') LIKE '%BIGINT', doc ->> 'datetime', NULL)::BIGINT AS published_at
    FROM (SELECT poll_id, round_started_at, ticker, received_at,
                 unnest(json_extract(body, '$[*]')) AS doc,
                 generate_subscripts(json_extract(body, '$[*]'), 1) AS place
          FROM polls
          WHERE succeeded)
),
feed_news AS (
    SELECT DISTINCT ON (url) * FROM listings WHERE url <> '' ORDER BY url, poll_id, place
),
articles AS (
    SELECT DISTINCT ON (ticker, url) *, published_at * 1000 AS news_ms
    FROM news_articles
    WHERE ticker IS NOT NULL AND published_at IS NOT NULL AND url <> ''
    ORDER BY ticker, url, news_id
),
texts AS (
    SELECT 'archive' AS origin, news_id::VARCHAR AS id, headline, summary FROM news_articles
    UNION ALL SELECT 'topic', message_id::VARCHAR, headline, summary FROM topic_news
    UNION ALL SELECT 'feed', url, headline, summary FROM feed_news
),
text_scores AS (
    SELECT origin, id, coalesce(sum(valence), 0) AS x, round(x / sqrt(x * x + 15), 4) AS score
    FROM (SELECT origin, id,
                 unnest(regexp_extract_all(concat(headline, ' ', summary), '[A-Za-z'']+') || ['']) AS word
          FROM texts)
    LEFT JOIN sentiment_lexicon ON term = lower(nullif(word, ''))
    GROUP BY origin, id
),
archive_scores AS (
    SELECT try_cast(id AS BIGINT) AS news_id, score FROM text_scores WHERE origin = 'archive'
),
topic_scores AS (
    SELECT try_cast(id AS BIGINT) AS message_id, score FROM text_scores WHERE origin = 'topic'
),
last_per_instant AS (
    SELECT DISTINCT ON (ticker, ms) * FROM priced ORDER BY ticker, ms, trade_id DESC
),
impacts AS (
    SELECT news_id, a.ticker, make_timestamp_ms(news_ms) AS news_time, earlier.price AS price_before,
           last(t.price ORDER BY t.ms, t.trade_id) FILTER (t.ms >= news_ms) AS price_after,
           (price_after - price_before) / price_before * 100 AS return_pct,
           count(*) FILTER (t.ms >= news_ms) AS trades_after,
           coalesce(sum(t.volume) FILTER (t.ms < news_ms), 0)::BIGINT AS volume_before,
           coalesce(sum(t.volume) FILTER (t.ms >= news_ms), 0)::BIGINT AS volume_after
    FROM articles a
    ASOF LEFT JOIN last_per_instant earlier ON earlier.ticker = a.ticker AND earlier.ms < news_ms
    LEFT JOIN priced t ON t.ticker = a.ticker AND t.ms BETWEEN news_ms - 900000 AND news_ms + 900000
    GROUP BY news_id, a.ticker, news_ms, earlier.price
)
