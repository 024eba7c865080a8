SELECT ticker, make_timestamp_ms(start_ms) AS window_start,
       make_timestamp_ms(start_ms + 1800000) AS window_end, count(*) AS trade_count,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM (SELECT *, (floor(ms / 300000)::BIGINT - unnest(range(6))) * 300000 AS start_ms FROM topic_priced)
GROUP BY ticker, start_ms
