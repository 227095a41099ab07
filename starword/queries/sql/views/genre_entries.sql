WITH lists AS (
    SELECT movie_id, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
    FROM current_movies
), pieces AS (
    SELECT movie_id, unnest(string_split(rtrim(body, '|'), '|')) AS piece
    FROM lists
    WHERE NOT regexp_full_match(body, '\|+')
)
SELECT movie_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre FROM pieces
