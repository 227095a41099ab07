SELECT kind, id, count(*) AS num_rows
FROM (
    SELECT 'unknown_movie' AS kind, movie_id AS id FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'unrated_movie', movie_id FROM movies ANTI JOIN ratings USING (movie_id)
    UNION ALL
    SELECT 'unknown_user', user_id FROM ratings ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'silent_user', user_id FROM users ANTI JOIN ratings USING (user_id)
)
WHERE id IS NOT NULL
GROUP BY kind, id
