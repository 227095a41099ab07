WITH used AS (
    SELECT id, category, word FROM words WHERE id IS NOT NULL AND category IS NOT NULL
), scored AS (
    SELECT category, word, freq, num_reviews,
           freq * ln((SELECT count(DISTINCT id) FROM used) / num_reviews) AS score
    FROM (SELECT category, word, count(*) AS freq FROM used GROUP BY category, word)
    JOIN (SELECT word, count(DISTINCT id) AS num_reviews FROM used GROUP BY word) USING (word)
)
SELECT *,
       row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, word)::INTEGER AS place
FROM scored
QUALIFY place <= 5
