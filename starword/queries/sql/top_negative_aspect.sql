SELECT aspect, count(DISTINCT id) AS negative_count
FROM reviews
WHERE sentiment = 'negative'
GROUP BY aspect
QUALIFY negative_count = max(negative_count) OVER ()
