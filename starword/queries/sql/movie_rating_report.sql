SELECT * FROM movie_report
