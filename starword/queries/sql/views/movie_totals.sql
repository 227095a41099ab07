SELECT movie_id, coalesce(title, 'UnknownMovie(' || movie_id || ')') AS title,
       count(*) AS total_ratings, sum(rating) AS rating_sum, avg(rating) AS avg_rating
FROM usable_ratings LEFT JOIN current_movies USING (movie_id)
GROUP BY 1, 2
