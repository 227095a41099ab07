SELECT movie_id, title, avg_rating, total_ratings,
       title || ' is the highest rated movie with an average rating of ' || printf('%.2f', avg_rating)
             || ' among movies with at least 5 ratings.' AS line
FROM movie_report
WHERE total_ratings >= 5
ORDER BY avg_rating DESC, movie_id
LIMIT 1
