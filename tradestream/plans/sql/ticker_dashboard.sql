WITH today AS (SELECT max(window_start)::DATE FROM stored_moves),
prices AS (
    SELECT ticker, max(window_start) AS last_bar_at, last(close ORDER BY start_ms) AS last_close,
           last(pct_move ORDER BY start_ms) AS last_move,
           sum(total_volume) FILTER (window_start::DATE = (FROM today)) AS shares
    FROM stored_moves
    GROUP BY ticker
),
alerted AS (
    SELECT ticker, last(headline ORDER BY event_time, alert_id) AS last_headline,
           count(*) FILTER (event_time::DATE = (FROM today) AND kind <> 'statistical_anomaly') AS news,
           count(*) FILTER (event_time::DATE = (FROM today) AND kind = 'statistical_anomaly') AS anomalies
    FROM alerts
    GROUP BY ticker
)
SELECT ticker, ticker IN (SELECT ticker FROM ticker_basket) AS in_basket, last_bar_at, last_close,
       last_move, coalesce(shares, 0)::BIGINT AS volume_today, coalesce(news, 0) AS news_alerts_today,
       coalesce(anomalies, 0) AS anomalies_today, last_headline
FROM (SELECT DISTINCT ticker FROM ticker_basket)
FULL JOIN prices USING (ticker) FULL JOIN alerted USING (ticker)
