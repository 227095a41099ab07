SELECT r.*, coalesce(title, 'UnknownMovie(' || movie_id || ')') AS title
FROM delivered_ratings r LEFT JOIN delivered_movies USING (movie_id)
