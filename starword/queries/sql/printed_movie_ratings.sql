SELECT row_number() OVER (ORDER BY movie_id) AS line_no,
       title || chr(9) || printf('AverageRating: %.2f (TotalRatings: %d)', avg_rating, total_ratings)
           AS line
FROM movie_totals
