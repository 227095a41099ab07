SELECT * FROM genre_report
