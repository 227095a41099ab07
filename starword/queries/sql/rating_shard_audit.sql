SELECT shard, count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL) AS null_user,
       count(*) FILTER (movie_id IS NULL) AS null_movie,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS unusable_rating,
       count(*) FILTER (isfinite(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
           AS off_scale,
       count(*) FILTER (ts IS NULL OR ts NOT BETWEEN 0 AND 4102444799) AS bad_time,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM current_users)) AS unknown_user,
       count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM current_movies)) AS unknown_movie,
       count(*) FILTER (copy_number > 1) AS repeated_rows
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY shard) AS copy_number
    FROM ratings
)
GROUP BY shard
