WITH indexed_texts AS (
    SELECT id, first(review ORDER BY length(review) DESC, review) AS review
    FROM reviews
    WHERE review IS NOT NULL
    GROUP BY id
)
SELECT word, id, count(DISTINCT pos) AS freq, list(DISTINCT pos ORDER BY pos) AS positions
FROM words JOIN indexed_texts USING (id, review)
GROUP BY word, id
