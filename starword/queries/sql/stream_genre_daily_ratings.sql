SELECT genre, rating_date, count(*) AS total_ratings, avg(rating) AS avg_rating
FROM dated_ratings JOIN genre_entries USING (movie_id)
GROUP BY genre, rating_date
