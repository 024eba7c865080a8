SELECT news_id, scored_text, (exclamations - questions) / (exclamations + questions + 1) AS sentiment_score
FROM (SELECT news_id, concat(headline, '. ', summary) AS scored_text,
             len(regexp_extract_all(scored_text, '!')) AS exclamations,
             len(regexp_extract_all(scored_text, '\?')) AS questions
      FROM news_articles)
