SELECT user_id, movie_id, avg(rating) AS rating
FROM usable_ratings
WHERE user_id IS NOT NULL
GROUP BY user_id, movie_id
