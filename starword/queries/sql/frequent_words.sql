SELECT word, count(id) AS freq FROM words GROUP BY word HAVING count(id) > 500
