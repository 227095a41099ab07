SELECT movie_id, total_ratings, rating_sum, avg_rating FROM movie_totals ORDER BY movie_id
