SELECT id, count(*) AS num_words FROM words GROUP BY id
