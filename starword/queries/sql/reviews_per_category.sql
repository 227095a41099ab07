SELECT category, count(DISTINCT id) AS num_reviews FROM reviews GROUP BY category
