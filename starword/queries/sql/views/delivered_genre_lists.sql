SELECT movie_id, title,
       CASE WHEN regexp_full_match(genres, '\|+') THEN []
            ELSE [regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                  FOR entry IN string_split(rtrim(genres, '|'), '|')] END AS genres
FROM delivered_movies
