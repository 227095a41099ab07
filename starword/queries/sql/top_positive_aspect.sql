SELECT aspect, count(DISTINCT id) AS positive_count
FROM reviews
WHERE sentiment = 'positive'
GROUP BY aspect
QUALIFY positive_count = max(positive_count) OVER ()
