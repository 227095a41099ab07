SELECT genre, avg(rating) AS avg_rating, count(*) AS total_ratings,
       genre || chr(9) || printf('AverageRating: %.2f (TotalRatings: %d)', avg(rating), count(*)) AS line
FROM delivered_ratings
JOIN (SELECT movie_id, unnest(genres) AS genre FROM delivered_genre_lists) USING (movie_id)
GROUP BY genre
