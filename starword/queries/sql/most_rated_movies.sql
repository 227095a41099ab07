SELECT movie_id, total_ratings, rating_sum, avg_rating
FROM movie_totals
QUALIFY total_ratings = max(total_ratings) OVER ()
