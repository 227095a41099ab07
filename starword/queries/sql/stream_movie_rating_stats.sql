SELECT movie_id, title, total_ratings, avg_rating FROM movie_report
