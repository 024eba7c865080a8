SELECT ticker, count(*) AS articles, avg(return_pct) AS avg_return,
       CASE WHEN count(*) >= 3 AND least(stddev_samp(score), stddev_samp(return_pct)) > 1e-9
            THEN corr(score, return_pct) END AS correlation
FROM impacts JOIN archive_scores USING (news_id)
WHERE return_pct IS NOT NULL
GROUP BY ticker
