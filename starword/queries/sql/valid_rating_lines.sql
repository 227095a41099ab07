SELECT line_no, movie_id, rating FROM delivered_ratings
