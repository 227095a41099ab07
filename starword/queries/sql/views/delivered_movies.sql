SELECT movie_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
FROM movie_line_parts
WHERE movie_id IS NOT NULL
GROUP BY movie_id
