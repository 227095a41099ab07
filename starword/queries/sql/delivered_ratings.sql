SELECT shard, user_id, movie_id, rating, ts FROM delivered_ratings
