SELECT 'words' AS report, word AS item, count(id) AS total
FROM delivered_words GROUP BY word HAVING count(id) > 500
UNION ALL
SELECT 'category', category, count(DISTINCT id) FROM delivered_reviews GROUP BY category
UNION ALL
SELECT 'aspect', aspect, count(DISTINCT id) FROM delivered_reviews GROUP BY aspect
