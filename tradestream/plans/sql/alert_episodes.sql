WITH numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES)
                  OVER (PARTITION BY ticker, kind ORDER BY event_time, alert_id) AS episode
    FROM (SELECT *, event_time - lag(event_time)
                        OVER (PARTITION BY ticker, kind ORDER BY event_time, alert_id) AS pause
          FROM alerts)
)
SELECT ticker, kind AS alert_type, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS alerts, count(DISTINCT headline) AS headlines,
       first(alert_id ORDER BY event_time, alert_id) AS first_alert_id,
       first(price ORDER BY event_time, alert_id) FILTER (price IS NOT NULL) AS first_price,
       last(price ORDER BY event_time, alert_id) FILTER (price IS NOT NULL) AS last_price
FROM numbered
GROUP BY ticker, kind, episode
