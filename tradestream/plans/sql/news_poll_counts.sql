SELECT round_started_at, count(*) AS polls, count(*) FILTER (NOT succeeded) AS failed_polls,
       (SELECT count(*) FROM listings WHERE round_started_at = p.round_started_at) AS listed,
       (SELECT count(*) FROM listings
        WHERE round_started_at = p.round_started_at AND coalesce(url, '') = '') AS without_url,
       (SELECT count(*) FROM feed_news WHERE round_started_at = p.round_started_at) AS new_headlines
FROM polls p
GROUP BY round_started_at
