SELECT category, word, count(id) AS freq,
       row_number() OVER (PARTITION BY category ORDER BY freq DESC, word)::INTEGER AS place
FROM words
WHERE sentiment = 'negative'
GROUP BY category, word
QUALIFY place <= 5
