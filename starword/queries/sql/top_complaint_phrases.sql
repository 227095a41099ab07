WITH phrases AS (
    SELECT id, aspect, unnest([2, 3]) AS num_tokens, unnest([second_token, third_token]) AS last_token,
           unnest([word || ' ' || second_token, word || ' ' || second_token || ' ' || third_token])
               AS phrase
    FROM words
    WHERE id IS NOT NULL AND aspect IS NOT NULL AND sentiment = 'negative'
)
SELECT aspect, num_tokens, phrase, count(DISTINCT id) AS num_reviews,
       row_number() OVER (
           PARTITION BY aspect, num_tokens ORDER BY num_reviews DESC, phrase)::INTEGER AS place
FROM phrases ANTI JOIN stopwords ON last_token = stopword
WHERE phrase IS NOT NULL
GROUP BY aspect, num_tokens, phrase
QUALIFY place <= 5
