SELECT ticker, local_time::DATE AS local_day,
       CASE WHEN isodow(local_time) > 5 THEN 'weekend'
            WHEN local_time::TIME < TIME '09:30:00' THEN 'before'
            WHEN local_time::TIME > TIME '16:00:00' THEN 'after'
            ELSE 'regular' END AS session_name,
       count(*) AS trade_count, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       count(*) FILTER (
           isodow(utc_time) <= 5 AND utc_time::TIME BETWEEN TIME '13:30:00' AND TIME '20:00:00'
       ) AS utc_rule_trades
FROM (SELECT *, make_timestamp_ms(ms) AS utc_time,
             timezone('America/New_York', timezone('UTC', utc_time)) AS local_time
      FROM placed)
GROUP BY ALL
