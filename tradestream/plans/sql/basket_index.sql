WITH relatives AS (
    SELECT ticker, window_start,
           close / first(close) OVER (PARTITION BY ticker ORDER BY start_ms) AS relative_price
    FROM minute_bars
    WHERE ticker IN (SELECT ticker FROM ticker_basket)
),
grid AS (
    SELECT window_start, unnest((SELECT list(DISTINCT ticker) FROM ticker_basket)) AS ticker
    FROM (SELECT DISTINCT window_start FROM relatives)
)
SELECT g.window_start, count(*) AS members,
       count(*) FILTER (r.window_start = g.window_start) AS traded,
       100 * avg(relative_price) AS index_level
FROM grid g ASOF JOIN relatives r ON r.ticker = g.ticker AND r.window_start <= g.window_start
GROUP BY g.window_start
