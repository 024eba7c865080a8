WITH labelled AS (
    SELECT *
    FROM news_articles
    JOIN (SELECT news_id, min(label) AS label FROM news_labels GROUP BY news_id
          HAVING count(DISTINCT label) = 1) USING (news_id)
),
uses AS (
    SELECT DISTINCT news_id, label,
           lower(unnest(regexp_extract_all(concat(headline, ' ', summary), '[A-Za-z'']+'))) AS term
    FROM labelled
)
SELECT term, count(*) FILTER (label = 'positive') AS positive_articles,
       count(*) FILTER (label = 'negative') AS negative_articles,
       ln((positive_articles + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 'positive'))
       - ln((negative_articles + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 'negative')) AS weight,
       term IN (SELECT term FROM sentiment_lexicon) AS in_lexicon
FROM uses
GROUP BY term
HAVING positive_articles + negative_articles >= 5
