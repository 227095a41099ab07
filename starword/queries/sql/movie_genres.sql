SELECT * FROM genre_entries
