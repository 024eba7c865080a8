WITH checked AS (
    SELECT topic, message_id, msg_key, msg_value, doc, ticker, ms,
           (price IS NULL AND (doc ->> 'price') IS NOT NULL)
           OR (volume IS NULL AND (doc ->> 'volume') IS NOT NULL)
           OR (received_at IS NULL AND (doc ->> 'received_at') IS NOT NULL) AS lost
    FROM topic_trades
    UNION ALL
    SELECT topic, message_id, msg_key, msg_value, doc, ticker, news_ms,
           received_at IS NULL AND (doc ->> 'received_at') IS NOT NULL
    FROM topic_news
)
SELECT topic, message_id,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN ticker IS NULL THEN 'no_ticker'
            WHEN ms IS NULL THEN 'no_time'
            WHEN lost THEN 'lost_value'
            WHEN msg_key IS DISTINCT FROM ticker THEN 'key_mismatch' END AS reason,
       msg_value
FROM checked
WHERE reason IS NOT NULL
