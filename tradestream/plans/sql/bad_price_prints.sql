WITH judged AS (
    SELECT *, CASE WHEN count(usable) OVER neighbours >= 5
                   THEN median(usable) OVER neighbours END AS median_price
    FROM (SELECT *, if(isfinite(price) AND price > 0, price, NULL) AS usable FROM placed)
    WINDOW neighbours AS (PARTITION BY ticker, floor(ms / 300000))
)
SELECT trade_id, ticker, price, median_price, if(usable IS NULL, 'unusable', 'outlier') AS reason
FROM judged
WHERE usable IS NULL OR abs((price - median_price) / median_price * 100) > 3 + 1e-9
