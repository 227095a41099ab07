SELECT category, word, count(id) AS freq FROM words GROUP BY category, word
