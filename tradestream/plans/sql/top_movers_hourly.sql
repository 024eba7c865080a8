SELECT window_start, if(pct_move > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY window_start, side ORDER BY round(abs(pct_move), 6) DESC, ticker
       )::INT AS place,
       ticker, open, close, pct_move, trade_count
FROM sized_bars
WHERE width = 3600000 AND abs(pct_move) > 1e-9
QUALIFY place <= 5
