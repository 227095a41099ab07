SELECT word AS first_word, second_token AS second_word, count(*) AS freq,
       ln(count(*) * sum(count(*)) OVER ()
          / (sum(count(*)) OVER (PARTITION BY word) * sum(count(*)) OVER (PARTITION BY second_token)))
           AS pmi
FROM (SELECT DISTINCT id, review, pos, word, second_token FROM words WHERE id IS NOT NULL)
ANTI JOIN stopwords ON second_token = stopword
WHERE second_token IS NOT NULL
GROUP BY word, second_token
QUALIFY freq >= 5
