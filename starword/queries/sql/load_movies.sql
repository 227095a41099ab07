SELECT * FROM delivered_genre_lists
