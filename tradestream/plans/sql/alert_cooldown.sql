WITH RECURSIVE sent AS (
    SELECT ticker, kind, min(event_time) AS sent_at FROM alerts GROUP BY ticker, kind
    UNION ALL
    SELECT ticker, kind, min(event_time)
    FROM sent JOIN alerts USING (ticker, kind)
    WHERE event_time >= sent_at + INTERVAL 15 MINUTES
    GROUP BY ticker, kind
)
SELECT first(alert_id ORDER BY a.event_time, alert_id) AS alert_id, ticker, kind AS alert_type,
       sent_at AS event_time, count(*) - 1 AS suppressed
FROM sent JOIN alerts a USING (ticker, kind)
WHERE a.event_time >= sent_at AND a.event_time < sent_at + INTERVAL 15 MINUTES
GROUP BY ticker, kind, sent_at
