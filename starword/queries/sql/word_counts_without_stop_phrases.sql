WITH phrases AS (
    SELECT regexp_extract_all(lower(stopword), '[^ ",()*]+') AS phrase FROM stopwords
), covered AS (
    SELECT DISTINCT review, unnest(range(pos, pos + len(phrase))) AS pos, true AS is_covered
    FROM tokens
    JOIN phrases ON word = phrase[1]
    JOIN (SELECT DISTINCT review, pieces FROM token_lists) USING (review)
    WHERE len(phrase) >= 2 AND pieces[pos:pos + len(phrase) - 1] = phrase
)
SELECT word, count(*) AS plain_freq, count(*) - count(is_covered) AS freq
FROM words LEFT JOIN covered USING (review, pos)
WHERE id IS NOT NULL
GROUP BY word
