WITH documents AS (
    SELECT news_id, concat(headline, '. ', summary) AS body,
           regexp_extract_all(body, '[A-Za-z'']+') AS words,
           len(regexp_extract_all(body, '!')) AS exclamations,
           len(regexp_extract_all(body, '\?')) AS questions
    FROM news_articles
),
tokens AS (
    SELECT *, CASE kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END::DOUBLE AS degree
    FROM (SELECT news_id, regexp_matches(body, '[a-z]') AS has_lower_case, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM documents)
    LEFT JOIN sentiment_lexicon ON term = lower(word)
),
adjusted AS (
    SELECT news_id,
           (valence + sign(valence) * (
               if(has_lower_case AND word = upper(word), 0.733, 0) + lag(degree, 1, 0) OVER reading
               + 0.95 * lag(degree, 2, 0) OVER reading + 0.9 * lag(degree, 3, 0) OVER reading))
           * pow(-0.74, count(*) FILTER (kind = 'negation')
                            OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * coalesce(1 + 0.5 * sign(place - min(place) FILTER (lower(word) = 'but')
                                                 OVER (PARTITION BY news_id)), 1) AS weight
    FROM tokens
    WINDOW reading AS (PARTITION BY news_id ORDER BY place)
),
totals AS (
    SELECT news_id,
           if(abs(total) > 1e-9,
              total + sign(total) * (0.292 * least(exclamations, 4)
                  + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END),
              0) AS x
    FROM documents
    LEFT JOIN (SELECT news_id, sum(weight) AS total FROM adjusted GROUP BY news_id) USING (news_id)
)
SELECT news_id, round(x / sqrt(x * x + 15), 4) AS sentiment_score FROM totals
