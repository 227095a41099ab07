SELECT movie_id, title, genres
FROM movies
WHERE movie_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
