WITH frames AS (
    SELECT frame_id, received_at, try_cast(frame_text AS JSON) AS doc,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 1
                WHEN (doc ->> 'type') = 'trade' THEN json_array_length(doc, 'data') END AS items
    FROM trade_frames
)
SELECT make_timestamp_ms(floor(received_at / 30000)::BIGINT * 30000) AS window_start,
       coalesce(sum(sent), 0)::BIGINT AS messages,
       (sum(items) - coalesce(sum(sent), 0))::BIGINT AS rejected
FROM frames
LEFT JOIN (SELECT frame_id, count(*) AS sent FROM feed_trades GROUP BY frame_id) USING (frame_id)
WHERE items > 0
GROUP BY window_start
