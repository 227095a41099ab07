SELECT category, word, count(*) FILTER (is_stored) AS freq_before, count(*) AS freq
FROM (
    SELECT id, category, word, true AS is_stored FROM words
    UNION ALL
    SELECT id, category, word, false FROM delivered_words
)
WHERE id IS NOT NULL
GROUP BY category, word
