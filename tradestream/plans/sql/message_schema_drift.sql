WITH readable AS (
    SELECT *, if(topic = 'trades',
                 ['ticker', 'price', 'volume', 'trade_timestamp', 'received_at'],
                 ['ticker', 'headline', 'summary', 'source', 'url', 'published_at', 'received_at']
              ) AS declared_names,
           list_reverse(json_keys(doc)) AS names, list_reverse(json_type(doc, '$.*')) AS types
    FROM messages
    WHERE doc IS NOT NULL
)
SELECT topic, field_name,
       CASE coalesce(types[list_position(names, field_name)], 'MISSING')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number' WHEN 'MISSING' THEN 'missing'
            ELSE lower(types[list_position(names, field_name)]) END AS json_type,
       list_contains(declared_names, field_name) AS declared, count(*) AS messages,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM (SELECT *, unnest(list_distinct(names || declared_names)) AS field_name FROM readable)
GROUP BY ALL
