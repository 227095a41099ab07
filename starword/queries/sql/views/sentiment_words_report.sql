SELECT sentiment, category, word, count(id) AS freq,
       row_number() OVER (PARTITION BY sentiment, category ORDER BY freq DESC, word)::INTEGER AS place
FROM delivered_words
WHERE sentiment IN ('positive', 'negative')
GROUP BY sentiment, category, word
QUALIFY place <= 5
