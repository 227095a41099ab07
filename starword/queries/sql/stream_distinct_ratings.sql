SELECT DISTINCT user_id, movie_id, rating, ts
FROM usable_ratings
WHERE user_id IS NOT NULL AND ts IS NOT NULL
