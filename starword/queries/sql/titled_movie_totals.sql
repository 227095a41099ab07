SELECT * FROM movie_totals
