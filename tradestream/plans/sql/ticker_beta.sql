WITH moves AS (
    SELECT ticker, pct_move AS own,
           avg(pct_move) FILTER (ticker IN (SELECT ticker FROM ticker_basket))
               OVER (PARTITION BY start_ms) AS market
    FROM sized_bars
    WHERE width = 300000
)
SELECT ticker, count(*) AS bars,
       CASE WHEN bars >= 3 AND stddev_samp(market) > 1e-9 THEN regr_slope(own, market) END AS beta,
       CASE WHEN beta IS NOT NULL THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN beta IS NOT NULL AND stddev_samp(own) > 1e-9 THEN regr_r2(own, market) END AS r_squared
FROM moves
WHERE market IS NOT NULL
GROUP BY ticker
