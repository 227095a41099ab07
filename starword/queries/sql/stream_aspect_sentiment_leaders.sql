SELECT sentiment, aspect, count(DISTINCT id) AS num_reviews,
       num_reviews = max(num_reviews) OVER (PARTITION BY sentiment) AS is_leader
FROM reviews
WHERE id IS NOT NULL AND sentiment IN ('positive', 'negative')
GROUP BY sentiment, aspect
