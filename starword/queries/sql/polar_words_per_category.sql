WITH counts AS (
    SELECT category, word, count(*) FILTER (sentiment = 'positive') AS positive_freq,
           count(*) FILTER (sentiment = 'negative') AS negative_freq
    FROM words
    WHERE id IS NOT NULL AND category IS NOT NULL AND sentiment IN ('positive', 'negative')
    GROUP BY category, word
), ratios AS (
    SELECT *, ln((positive_freq + 1) / (sum(positive_freq) OVER same + count(*) OVER same))
            - ln((negative_freq + 1) / (sum(negative_freq) OVER same + count(*) OVER same)) AS log_ratio
    FROM counts
    WINDOW same AS (PARTITION BY category)
)
SELECT category, polarity, word, positive_freq, negative_freq, log_ratio,
       row_number() OVER (
           PARTITION BY category, polarity ORDER BY direction * round(log_ratio, 9) DESC, word
       )::INTEGER AS place
FROM (SELECT *, unnest(['positive', 'negative']) AS polarity, unnest([1, -1]) AS direction FROM ratios)
WHERE positive_freq + negative_freq >= 5
QUALIFY place <= 5
