SELECT ticker, (hour(local_time) * 2 + minute(local_time) // 30)::INT AS half_hour, count(*) AS bars,
       avg(pct_move) AS avg_move, stddev_samp(pct_move) AS stddev_move,
       sum(shares)::BIGINT AS total_volume,
       sum(shares) / nullif(sum(sum(shares)) OVER (PARTITION BY ticker), 0) AS volume_share
FROM (SELECT ticker, pct_move, total_volume AS shares,
             timezone('America/New_York', timezone('UTC', window_start)) AS local_time
      FROM minute_bars)
GROUP BY ticker, half_hour
