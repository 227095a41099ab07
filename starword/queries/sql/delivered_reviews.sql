SELECT * FROM delivered_reviews
