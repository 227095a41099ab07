SELECT ['aspect_category', 'aspect', 'category', 'all'][grouping(aspect, category) + 1] AS grain,
       aspect, category, count(DISTINCT id) AS num_reviews,
       count(DISTINCT id) FILTER (sentiment = 'positive') AS positive_reviews,
       count(DISTINCT id) FILTER (sentiment = 'negative') AS negative_reviews,
       negative_reviews / num_reviews AS negative_share
FROM reviews
WHERE id IS NOT NULL
GROUP BY CUBE (aspect, category)
HAVING count(*) > 0
