SELECT 'movie' AS report, row_number() OVER (ORDER BY movie_id) AS line_no, line FROM movie_report
UNION ALL
SELECT 'genre', row_number() OVER (ORDER BY genre), line FROM genre_report
UNION ALL
SELECT 'gender', row_number() OVER (ORDER BY movie_id), line FROM gender_report
UNION ALL
SELECT 'age_group', row_number() OVER (ORDER BY movie_id), line FROM age_group_report
