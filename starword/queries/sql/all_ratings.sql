SELECT user_id, movie_id, rating, ts, shard FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, shard FROM delivered_ratings
