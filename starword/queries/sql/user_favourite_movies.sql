SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INTEGER AS place
FROM pair_ratings
QUALIFY place <= 5
