-- DuckDB lowercases letter by letter, so Unicode's rules for dotted I and final sigma are added.
WITH lowered AS (
    SELECT *, lower(regexp_replace(replace(review, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
                  AS body
    FROM delivered_reviews
)
SELECT id, word, category, aspect, sentiment
FROM (SELECT *, unnest(regexp_extract_all(body, '[^ ",()*]+')) AS word FROM lowered)
ANTI JOIN stopwords ON word = stopword
