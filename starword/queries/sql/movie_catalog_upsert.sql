SELECT movie_id, coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'kept'
            WHEN s.title = d.title AND s.genres = d.genres THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM current_movies s FULL JOIN delivered_movies d USING (movie_id)
