SELECT id, category, aspect, list(DISTINCT sentiment ORDER BY sentiment) AS sentiments,
       count(*) AS num_rows,
       bool_or(sentiment = 'positive') AND bool_or(sentiment = 'negative') AS opposed
FROM reviews
WHERE id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY id, category, aspect
HAVING count(DISTINCT sentiment) >= 2
