SELECT genre, gender, age_group, count(*) AS total_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS num_users
FROM usable_ratings JOIN current_users USING (user_id) JOIN genre_entries USING (movie_id)
GROUP BY genre, CUBE (gender, age_group)
UNION ALL
SELECT NULL, gender, age_group, count(*), avg(rating), count(DISTINCT user_id)
FROM usable_ratings JOIN current_users USING (user_id) SEMI JOIN genre_entries USING (movie_id)
GROUP BY CUBE (gender, age_group)
HAVING count(*) > 0
