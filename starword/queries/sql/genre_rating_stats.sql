SELECT genre, avg(rating) AS avg_rating, count(*) AS total_ratings
FROM usable_ratings JOIN genre_entries USING (movie_id)
GROUP BY genre
