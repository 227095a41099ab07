SELECT movie_id, title, avg_rating, total_ratings FROM movie_totals
