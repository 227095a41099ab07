SELECT genre, movie_id, title, avg_rating, total_ratings,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)::INTEGER AS place
FROM movie_totals JOIN (SELECT DISTINCT * FROM genre_entries) USING (movie_id)
WHERE total_ratings >= 5
QUALIFY place <= 5
