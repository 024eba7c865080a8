WITH moves AS (
    SELECT * FROM sized_bars WHERE width = 300000 AND ticker IN (SELECT ticker FROM ticker_basket)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_bars,
       CASE WHEN count(*) >= 3 AND least(stddev_samp(a.pct_move), stddev_samp(b.pct_move)) > 1e-9
            THEN corr(a.pct_move, b.pct_move) END AS correlation
FROM moves a JOIN moves b ON a.start_ms = b.start_ms AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
