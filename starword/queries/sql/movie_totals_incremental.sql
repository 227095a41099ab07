SELECT movie_id, count(*) AS total_ratings, sum(rating) AS rating_sum, avg(rating) AS avg_rating,
       count(DISTINCT shard) AS num_shards, max(shard) AS last_shard
FROM usable_ratings
GROUP BY movie_id
