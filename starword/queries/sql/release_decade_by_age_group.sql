SELECT TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[\x00-\x20]*$', 1) AS INTEGER) // 10 * 10 AS decade,
       age_group, count(DISTINCT movie_id) AS num_movies, count(*) AS total_ratings,
       avg(rating) AS avg_rating
FROM usable_ratings JOIN current_users USING (user_id) JOIN current_movies USING (movie_id)
WHERE age IS NOT NULL
GROUP BY 1, 2
