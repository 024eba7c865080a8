WITH gaps AS (
    SELECT ticker, ms AS end_ms,
           lag(ms) OVER (PARTITION BY ticker, floor(ms / 86400000) ORDER BY ms) AS start_ms
    FROM placed
    QUALIFY end_ms - start_ms > 300000
),
feed AS (SELECT ms, count(*) AS here, sum(count(*)) OVER (ORDER BY ms) AS so_far FROM placed GROUP BY ms)
SELECT ticker, make_timestamp_ms(start_ms) AS gap_start, make_timestamp_ms(end_ms) AS gap_end,
       end_ms - start_ms AS gap_ms, (b.so_far - b.here - a.so_far)::BIGINT AS other_trades
FROM gaps JOIN feed a ON a.ms = start_ms JOIN feed b ON b.ms = end_ms
