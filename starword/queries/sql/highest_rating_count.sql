SELECT max(total_ratings) AS total_ratings FROM movie_totals HAVING count(*) > 0
