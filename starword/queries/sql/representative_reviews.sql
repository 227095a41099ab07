WITH query_words AS (
    SELECT category, word
    FROM words
    WHERE id IS NOT NULL AND category IS NOT NULL
    GROUP BY category, word
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word) <= 5
), document_words AS (
    SELECT id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT DISTINCT id, review, pos, word FROM words WHERE id IS NOT NULL)
    GROUP BY id, word
), lengths AS (
    SELECT id, sum(f) / avg(sum(f)) OVER () AS relative_length, count(*) OVER () AS num_documents
    FROM document_words
    GROUP BY id
), scored AS (
    SELECT category, id,
           sum(ln(1 + (num_documents - holders + 0.5) / (holders + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM query_words JOIN document_words USING (word) JOIN lengths USING (id)
    SEMI JOIN reviews USING (id, category)
    GROUP BY category, id
)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, id)::INTEGER AS place
FROM scored
QUALIFY place <= 5
