SELECT * FROM delivered_movies
