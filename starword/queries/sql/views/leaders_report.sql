SELECT sentiment, aspect, count(DISTINCT id) AS num_reviews
FROM delivered_reviews
WHERE sentiment IN ('positive', 'negative')
GROUP BY sentiment, aspect
QUALIFY num_reviews = max(num_reviews) OVER (PARTITION BY sentiment)
