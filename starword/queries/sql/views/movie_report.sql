SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS total_ratings,
       title || chr(9) || printf('AverageRating: %.2f (TotalRatings: %d)', avg(rating), count(*)) AS line
FROM titled_delivered_ratings
GROUP BY movie_id, title
