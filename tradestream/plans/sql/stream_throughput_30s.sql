SELECT topic, topic_partition,
       time_bucket(INTERVAL 30 SECONDS, make_timestamp(epoch_us(appended_at))) AS window_start,
       count(*) AS messages, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM messages
GROUP BY ALL
