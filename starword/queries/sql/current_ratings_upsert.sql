SELECT *
FROM (
    SELECT user_id, movie_id, rating, ts, 'stored' AS source FROM usable_ratings
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 'delivered' FROM delivered_ratings
)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, source = 'delivered')
