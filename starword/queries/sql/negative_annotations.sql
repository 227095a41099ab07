SELECT * FROM reviews WHERE sentiment = 'negative'
