SELECT gender, age_group, movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings
FROM usable_ratings JOIN current_users USING (user_id)
WHERE gender <> 'other' AND age IS NOT NULL
GROUP BY gender, age_group, movie_id
HAVING count(*) >= 5
