SELECT movie_id, gender, age_group, count(*) AS total_ratings, avg(rating) AS avg_rating
FROM usable_ratings JOIN current_users USING (user_id)
GROUP BY movie_id, gender, age_group
