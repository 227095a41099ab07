SELECT * FROM delivered_words
