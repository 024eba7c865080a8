SELECT alert_id, ticker, price, headline, event_time, kind AS alert_type
FROM alerts
QUALIFY coalesce(
    event_time - lag(event_time) OVER (
        PARTITION BY ticker, price, headline, kind ORDER BY event_time, alert_id
    ) > to_minutes(if(kind = 'statistical_anomaly', 35, 0)),
    true
)
