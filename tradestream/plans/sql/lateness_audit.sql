WITH lags AS (
    SELECT *, max(ms) OVER (
               PARTITION BY feed ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - ms AS lag_ms
    FROM (SELECT 'trades' AS feed, trade_id AS id, ticker, ms FROM placed
          UNION ALL
          SELECT 'news', news_id, ticker, published_at * 1000
          FROM news_articles
          WHERE ticker IS NOT NULL AND published_at IS NOT NULL)
),
settings AS (
    SELECT feed, unnest([0, 30, 120, 300, 1200, 3600]) AS allowance_s
    FROM (VALUES ('trades'), ('news')) feeds(feed)
)
SELECT feed, allowance_s, count(id) AS total_rows,
       count(*) FILTER (lag_ms > allowance_s * 1000) AS late_rows,
       count(DISTINCT (ticker, floor(ms / 60000))) FILTER (lag_ms > allowance_s * 1000) AS minutes_touched
FROM settings LEFT JOIN lags USING (feed)
GROUP BY feed, allowance_s
