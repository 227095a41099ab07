SELECT user_id, count(*) AS total_ratings, sum(rating) AS rating_sum, avg(rating) AS avg_rating
FROM usable_ratings
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 20
