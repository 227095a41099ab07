-- A movie line's id, title and genres: what lies before, between and after its outer commas.
WITH cut AS (
    SELECT *, regexp_extract(line, '(?s)^([^,]*),(.*),([^,]*)$', ['id', 'title', 'genres']) AS raw
    FROM movie_lines
), trimmed AS (
    SELECT *, [regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR piece IN [raw.id, raw.title, raw.genres]] AS parts
    FROM cut
)
SELECT line_no, line,
       CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END
           AS movie_id,
       parts[2] AS title, parts[3] AS genres
FROM trimmed
