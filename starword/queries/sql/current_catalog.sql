SELECT * FROM current_movies
