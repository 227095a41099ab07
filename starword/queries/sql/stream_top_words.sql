SELECT sentiment, category, word, count(*) AS freq,
       row_number() OVER (PARTITION BY sentiment, category ORDER BY freq DESC, word)::INTEGER AS place
FROM words
WHERE id IS NOT NULL AND sentiment IN ('positive', 'negative')
GROUP BY sentiment, category, word
QUALIFY place <= 5
